"""Tests that jobs given an unsafe output path fail before overwriting data or hiding it from readers."""

import pytest

from tests.building import (
    make_csv_text,
    make_df,
    make_message,
    make_bronze_row,
    write_table,
)
from wardline.errors import OutputError
from wardline.jobs import ingest
from wardline.schemas import BRONZE, FEED, SILVER
from wardline.sources.silver_table import read_silver
from wardline.sources.tables import replace_table
from wardline.streaming.encounters import ingest_feed
from wardline.streaming.sinks import Run
from wardline.streaming.sources import read_stream


@pytest.mark.parametrize("output", ["lake", "lake/exports", "lake/exports/march.csv"])
def test_replace_table_rejects_non_table_path(spark, tmp_path, output):
    export = tmp_path / "lake" / "exports" / "march.csv"
    export.parent.mkdir(parents=True)
    export.write_text(make_csv_text([make_bronze_row()]))
    with pytest.raises(OutputError, match="something other than a table"):
        replace_table(spark.range(1), str(tmp_path / output))
    assert export.read_text() == make_csv_text([make_bronze_row()])


@pytest.mark.parametrize("leftover", ["_temporary", "event_year=2024"])
def test_replace_table_overwrites_incomplete_write(spark, tmp_path, leftover):
    (tmp_path / leftover).mkdir()
    assert replace_table(spark.range(3), str(tmp_path)).count() == 3


def test_ingest_does_not_overwrite_its_input(spark, tmp_path):
    export = replace_table(
        make_df(spark, [make_bronze_row()], BRONZE), f"{tmp_path}/raw_export"
    )
    with pytest.raises(OutputError, match="would destroy"):
        ingest.ingest_export(
            spark, f"{tmp_path}/raw_export", f"file:{tmp_path}/raw_export/", "parquet"
        )
    assert (
        ingest.ingest_export(
            spark, f"{tmp_path}/raw_export", f"{tmp_path}/raw", "parquet"
        ).count()
        == 1
    )
    assert export.count() == 1


class TestStreamingTables:
    @pytest.fixture
    def silver_path(self, tmp_path):
        return str(tmp_path / "silver")

    @pytest.fixture
    def stream(self, spark, tmp_path, silver_path):
        """Return a function that adds one patient's message to the feed and runs the stream from a given checkpoint."""
        (tmp_path / "feed").mkdir()

        def run_stream(patient_id, progress="progress"):
            write_table(
                tmp_path / "feed" / f"{patient_id}.parquet",
                [make_message(1, patient_id=patient_id)],
                FEED,
            )
            feed = read_stream(spark, str(tmp_path / "feed"), FEED)
            return ingest_feed(
                feed, silver_path, Run(str(tmp_path / progress))
            ).finish()

        return run_stream

    def test_stream_rejects_table_written_by_batch_job(
        self, spark, silver_path, stream
    ):
        ingest.merge_load(make_df(spark, [make_bronze_row()], BRONZE), silver_path)
        with pytest.raises(OutputError, match="data from another job"):
            stream("PT2")
        assert read_silver(spark, silver_path).first().patient_id == "PT1"

    def test_batch_job_rejects_table_written_by_stream(
        self, spark, silver_path, stream
    ):
        stream("PT2")
        with pytest.raises(OutputError, match="belongs to a stream"):
            ingest.merge_load(make_df(spark, [make_bronze_row()], BRONZE), silver_path)

    def test_stream_requires_original_checkpoint_to_resume(self, stream):
        stream("PT2")
        with pytest.raises(OutputError, match="progress is not at"):
            stream("PT3", progress="elsewhere")
        assert stream("PT4").count() == 3
