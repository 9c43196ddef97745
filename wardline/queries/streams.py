"""Queries that replay a stored table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from wardline.queries import sql
from wardline.queries.warehouse import GOLD_DAILY_VOLUME_SQL
from wardline.schemas import SILVER_COLUMNS
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import DELIVERIES, FEED, HISTORY, REQUESTS, SCORED_CASES
from wardline.streaming import encounters, predictions
from wardline.streaming.sinks import Run
from wardline.streaming.sources import replay

STREAM_INGEST_ENCOUNTERS_SQL = f"FROM {sql.clean_bronze(sql.FEED_ROWS)}"


def stream_ingest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed as a stream and return the resulting silver table."""
    job = encounters.ingest_feed(
        replay(spark, FEED, data_dir),
        create_scratch_folder(spark, "silver"),
        _create_run(spark),
    )
    return job.finish().select(*SILVER_COLUMNS)


def stream_csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into silver and return one audit record per delivery."""
    output_paths = create_scratch_folder(spark, "silver"), create_scratch_folder(
        spark, "audit"
    )
    job = encounters.ingest_files(
        replay(spark, DELIVERIES, data_dir), *output_paths, _create_run(spark)
    )
    return job.finish().select(
        "file_id", "status", "records", "silver_rows", "unlabelled_rows"
    )


STREAM_DAILY_VOLUME_SQL = GOLD_DAILY_VOLUME_SQL


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart, updated incrementally from a stream of silver rows."""
    silver_stream = replay(spark, HISTORY, data_dir)
    return encounters.daily_volume(
        silver_stream, create_scratch_folder(spark, "daily_volume"), _create_run(spark)
    ).finish()


STREAM_DEPARTMENT_WAITS_SQL = f"SELECT department, {sql.MEASURES} FROM {sql.clean_bronze(sql.FEED_ROWS)} GROUP BY ALL"


def stream_department_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department metrics, updated incrementally from the raw feed."""
    feed_stream = replay(spark, FEED, data_dir)
    return encounters.department_waits(
        feed_stream,
        create_scratch_folder(spark, "department_waits"),
        _create_run(spark),
    ).finish()


STREAM_WAIT_MONITOR_SQL = """
SELECT time_bucket(INTERVAL 6 HOURS, event_datetime) - to_hours(earlier) AS period_start, department,
    count(*) AS total_encounters, mean(wait_time_minutes) AS avg_wait_time_minutes,
    max(wait_time_minutes) AS max_wait_time_minutes
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM encounter_history WHERE event_datetime IS NOT NULL)
GROUP BY ALL"""


def stream_wait_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wait times per department over a 24-hour window that slides every six hours."""
    silver_stream = replay(spark, HISTORY, data_dir)
    return encounters.wait_monitor(
        silver_stream, create_scratch_folder(spark, "wait_monitor"), _create_run(spark)
    ).finish()


STREAM_REQUEST_VALIDATION_SQL = f"""
SELECT date_trunc('hour', requested_at) AS hour_start,
    count(DISTINCT request_id) FILTER (is_valid) AS valid_requests,
    count(DISTINCT request_id) FILTER (NOT is_valid) AS rejected_requests,
    count(*) - count(DISTINCT request_id) AS retries
FROM {sql.REQUESTS_WITH_VALIDATION}
GROUP BY ALL"""


def stream_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of valid, rejected and retried prediction requests."""
    output_paths = create_scratch_folder(
        spark, "request_counts"
    ), create_scratch_folder(spark, "quarantine")
    return predictions.validate_requests(
        replay(spark, REQUESTS, data_dir), *output_paths, _create_run(spark)
    ).finish()


STREAM_MODEL_MONITOR_SQL = f"""
SELECT model_name, scored_at::DATE AS score_date,
    count(*) FILTER (score >= 0.5 AND admitted = 1) AS true_positives,
    count(*) FILTER (score >= 0.5 AND admitted = 0) AS false_positives,
    count(*) FILTER (score < 0.5 AND admitted = 1) AS false_negatives,
    count(*) FILTER (score < 0.5 AND admitted = 0) AS true_negatives,
    coalesce(mean((score >= 0.5)::INT) FILTER (admitted = 1), 0) AS recall,
    coalesce(mean(admitted) FILTER (score >= 0.5), 0) AS "precision"
FROM {sql.VALID_SCORED_CASES}
GROUP BY ALL"""


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily confusion matrix counts, recall and precision for each model."""
    scored_stream = replay(spark, SCORED_CASES, data_dir)
    return predictions.model_monitor(
        scored_stream, create_scratch_folder(spark, "model_monitor"), _create_run(spark)
    ).finish()


def _create_run(spark: SparkSession) -> Run:
    return Run(create_scratch_folder(spark, "progress"))
