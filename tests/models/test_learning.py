"""Tests for feature encoding and model training on small synthetic datasets with known results."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import collect_tuples
from wardline.models.explain import odds_ratios
from wardline.plans.features import FeatureSet, value_counts

AGE_AND_WARD = FeatureSet(columns=("age", "ward"), categorical=("ward",))
SCHEMA = "age double, ward string, admitted int"


@pytest.fixture(scope="module")
def people():
    """Generate patients with some missing ages. About one in five is admitted, mostly older or from one ward."""
    rng = np.random.default_rng(6)
    age = rng.integers(0, 100, 3000).astype(float)
    ward = rng.choice(["a", "b", "c"], 3000)
    admitted = rng.random(3000) < brute_force.sigmoid(age / 12 + 3 * (ward == "a") - 8)
    return pd.DataFrame(
        {
            "age": np.where(age == 50, np.nan, age),
            "ward": ward,
            "admitted": admitted.astype("int32"),
        }
    )


@pytest.fixture(scope="module")
def train(spark, people):
    return spark.createDataFrame(people[:2000], SCHEMA)


@pytest.mark.parametrize("constant_ward", [False, True])
def test_odds_ratios_match_reference_logistic_fit(spark, people, constant_ward):
    rows = people.assign(ward="a") if constant_ward else people
    terms, matrix = brute_force.design_matrix(rows, rows, AGE_AND_WARD)
    expected = dict(zip(terms, np.exp(brute_force.fit_logistic(matrix, rows.admitted))))
    ratios = collect_tuples(
        odds_ratios(spark.createDataFrame(rows, SCHEMA), AGE_AND_WARD)
    )
    assert {
        (feature, category): ratio for feature, category, ratio in ratios
    } == pytest.approx(expected, rel=1e-5)


def test_odds_ratios_are_empty_for_single_class(train):
    assert odds_ratios(train.where("admitted = 1"), AGE_AND_WARD).isEmpty()
