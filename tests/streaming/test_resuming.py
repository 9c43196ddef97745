"""Tests that streams match their batch equivalents, even after failing between a micro-batch write and its commit."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import col, when

from tests import awkward
from tests.building import make_deliveries, make_df, write_table
from tests.comparing import assert_same_rows
from wardline import schemas
from wardline.errors import MissingInputError
from wardline.plans import decisions, gold, reports, requests
from wardline.plans.deliveries import validate_deliveries, clean_deliveries
from wardline.plans.silver import clean_encounters
from wardline.sources.silver_table import read_silver
from wardline.streaming import encounters, predictions
from wardline.streaming.repeats import deduplicate_stream
from wardline.streaming.sinks import Run, state_on_disk
from wardline.streaming.sources import read_stream


@pytest.fixture
def in_two_runs(spark, tmp_path, configure):
    """Return a function that streams every other row, deletes the checkpoint commit and resumes with the rest."""
    configure({"spark.sql.shuffle.partitions": "2"})
    source = tmp_path / "source"
    run = Run(str(tmp_path / "progress"))
    source.mkdir()

    def run_with_restart(job, rows, schema, *paths):
        write_table(source / "early.parquet", rows[1::2], schema)
        job(read_stream(spark, str(source), schema), *paths, run).finish()
        commits = list(tmp_path.glob("progress/**/commits/*0*"))
        assert commits
        for commit in commits:
            commit.unlink()

        write_table(source / "late.parquet", rows[::2], schema)
        return job(read_stream(spark, str(source), schema), *paths, run).finish()

    return run_with_restart


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def cleaned_feed(spark):
    return clean_encounters(make_df(spark, awkward.FEED, schemas.BRONZE))


def test_feed_ingestion_matches_batch(spark, in_two_runs, output, cleaned_feed):
    in_two_runs(encounters.ingest_feed, awkward.FEED, schemas.FEED, output)
    assert_same_rows(read_silver(spark, output), cleaned_feed)


def test_department_waits_match_batch(in_two_runs, output, cleaned_feed):
    mart = in_two_runs(encounters.department_waits, awkward.FEED, schemas.FEED, output)
    assert_same_rows(mart, gold.department_measures(cleaned_feed))


@pytest.mark.parametrize(
    ("job", "plan", "rows", "schema"),
    [
        (encounters.daily_volume, gold.daily_volume, awkward.HISTORY, schemas.SILVER),
        (
            encounters.wait_monitor,
            reports.sliding_waits,
            awkward.HISTORY,
            schemas.SILVER,
        ),
        (
            predictions.model_monitor,
            decisions.daily_confusion,
            awkward.SCORED_CASES,
            schemas.SCORED_CASES,
        ),
    ],
    ids=["daily_volume", "wait_monitor", "model_monitor"],
)
def test_streaming_aggregation_matches_batch(
    spark, in_two_runs, output, job, plan, rows, schema
):
    assert_same_rows(
        in_two_runs(job, rows, schema, output), plan(make_df(spark, rows, schema))
    )


def test_file_ingestion_matches_batch(spark, tmp_path, in_two_runs, output):
    files = make_deliveries(awkward.CSV_FILES)
    audit = in_two_runs(
        encounters.ingest_files,
        files,
        schemas.DELIVERIES,
        output,
        str(tmp_path / "audit"),
    )
    assert_same_rows(audit.select("file_id"), [(file["file_id"],) for file in files])
    expected = clean_deliveries(
        validate_deliveries(make_df(spark, files, schemas.DELIVERIES))
    )
    assert_same_rows(
        read_silver(spark, output, extra_columns=True),
        expected.drop(schemas.FINGERPRINT_COLUMN),
    )


def test_request_validation_matches_batch(spark, tmp_path, in_two_runs, output):
    quarantine = str(tmp_path / "quarantine")
    hourly_counts = in_two_runs(
        predictions.validate_requests,
        awkward.REQUESTS,
        schemas.REQUESTS,
        output,
        quarantine,
    )

    requests_df = make_df(spark, awkward.REQUESTS, schemas.REQUESTS)
    valid_count = requests.valid_requests(requests_df).count()
    rejected_count = requests.rejected_requests(requests_df).count()
    assert_same_rows(
        hourly_counts.groupBy().sum(),
        [
            (
                valid_count,
                rejected_count,
                requests_df.count() - valid_count - rejected_count,
            )
        ],
    )
    assert_same_rows(
        spark.read.parquet(quarantine), requests.rejected_requests(requests_df)
    )


def test_micro_batch_updates_hourly_state_once_and_writes_one_file_per_month(
    spark, tmp_path, output
):
    source = tmp_path / "source"
    run = Run(str(tmp_path / "progress"))
    source.mkdir()
    hourly_requests = [
        {"request_id": hour, "requested_at": datetime(2025, 1, 1, hour)}
        for hour in range(24)
    ]
    write_table(source / "day.parquet", hourly_requests, schemas.REQUESTS)
    stream = read_stream(spark, str(source), schemas.REQUESTS)
    job = predictions.validate_requests(
        stream, output, str(tmp_path / "quarantine"), run
    )
    assert_same_rows(
        job.finish(),
        [(request["requested_at"], 0, 1, 0) for request in hourly_requests],
    )

    rows_updated = {
        state.operatorName: state.numRowsUpdated
        for state in job.queries[0].lastProgress.stateOperators
    }
    assert (
        rows_updated["stateStoreSave"],
        len(list(tmp_path.glob("output/part=202501/*.parquet"))),
    ) == (24, 1)


def test_score_calls_raises_when_model_is_missing(spark, tmp_path, output):
    stream = read_stream(spark, str(tmp_path), schemas.CALLS)
    with pytest.raises(MissingInputError, match="Admission model not found"):
        predictions.score_calls(
            stream, str(tmp_path / "model"), output, Run(str(tmp_path / "progress"))
        )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    skewed_df = spark.range(0, 90_000, 1, 3).select(
        when(col("id") % 3 == 0, col("id")).otherwise(0).alias("key")
    )
    skewed_df.write.parquet(str(tmp_path / "source"))
    deduplicated_df = deduplicate_stream(
        read_stream(spark, str(tmp_path / "source"), skewed_df.schema), "key"
    )
    query = Run(str(tmp_path / "progress")).start(
        deduplicated_df.writeStream.format("noop")
    )
    query.awaitTermination()

    (state,) = query.lastProgress.stateOperators
    assert state.numRowsUpdated == 30_000
    assert state.customMetrics["numDroppedDuplicateRows"] < 100


def test_state_stores_do_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    manifest_glob = "StateStore*/*/MANIFEST*"
    existing_manifests = set(local_dir.glob(manifest_glob))
    keys = spark.range(10)
    keys.write.parquet(str(tmp_path / "source"))
    deduplicated_df = deduplicate_stream(
        read_stream(spark, str(tmp_path / "source"), keys.schema), "id"
    )
    with state_on_disk(spark):
        query = Run(str(tmp_path / "progress"), "1 second").start(
            deduplicated_df.writeStream.format("noop")
        )
    query.processAllAvailable()
    allocated_bytes = [
        file.stat().st_blocks * 512
        for file in set(local_dir.glob(manifest_glob)) - existing_manifests
    ]
    query.stop()
    assert max(allocated_bytes) < 2**20
