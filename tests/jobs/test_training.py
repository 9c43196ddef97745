"""Tests for the model training, comparison and scoring jobs."""

import logging
from datetime import datetime

import pytest
from tests.building import make_request, write_table
from wardline.errors import MissingInputError
from wardline.jobs import scoring
from wardline.schemas import REQUESTS, SILVER
from wardline.sources.tables import HISTORY


def test_scoring_without_model_raises_and_writes_nothing(spark, tmp_path):
    requests_path = write_table(
        tmp_path / "requests.parquet", [make_request(1)], REQUESTS
    )
    with pytest.raises(MissingInputError, match="Admission model not found"):
        scoring.score_requests(
            spark, requests_path, str(tmp_path / "model"), str(tmp_path / "results")
        )
    assert not (tmp_path / "results").exists()
