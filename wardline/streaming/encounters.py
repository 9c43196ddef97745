"""Streaming jobs that incrementally update the silver table and the marts as encounters arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, year

from wardline.functions.times import year_month
from wardline.jobs.ingest import ingest_deliveries, read_audit
from wardline.plans import gold, reports, silver
from wardline.schemas import BRONZE_COLUMNS, FINGERPRINT_COLUMN, YEAR_COLUMN
from wardline.sources.deliveries import list_empty_deliveries
from wardline.sources.silver_table import with_year
from wardline.streaming.repeats import deduplicate_stream
from wardline.streaming.sinks import (
    Run,
    StreamJob,
    append_to,
    state_on_disk,
    upsert_into,
)

_DEPARTMENT_BUCKETS = 4


def ingest_feed(feed: DataFrame, silver_path: str, run: Run) -> StreamJob:
    """Append the feed's cleaned encounters to a silver table. This stream must be the table's only writer."""
    with state_on_disk(feed.sparkSession):
        return append_to(with_year(_clean(feed)), silver_path, run, [YEAR_COLUMN])


def ingest_files(
    deliveries: DataFrame, silver_path: str, audit_path: str, run: Run, folder: str = ""
) -> StreamJob:
    """Load delivered CSV files into silver as they land. The returned job reads the audit table.

    Pass the stream's source directory as ``folder`` to also audit zero-byte files.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        deliveries_df = (
            batch_df.union(list_empty_deliveries(batch_df.sparkSession, folder))
            if folder
            else batch_df
        )
        ingest_deliveries(deliveries_df, silver_path, audit_path)

    writer = deliveries.writeStream.foreachBatch(ingest_batch)
    return StreamJob(
        [run.start(writer)], lambda: read_audit(deliveries.sparkSession, audit_path)
    )


def daily_volume(encounters: DataFrame, mart_path: str, run: Run) -> StreamJob:
    """Maintain the daily volume mart from a stream of silver rows, updating past days when late data arrives."""
    return upsert_into(
        gold.daily_volume(encounters),
        mart_path,
        run,
        ["event_date"],
        year("event_date"),
    )


def department_waits(feed: DataFrame, mart_path: str, run: Run) -> StreamJob:
    """Maintain per-department metrics directly from the raw feed."""
    bucket = pmod(F.hash("department"), lit(_DEPARTMENT_BUCKETS))
    with state_on_disk(feed.sparkSession):
        return upsert_into(
            gold.department_measures(_clean(feed)),
            mart_path,
            run,
            ["department"],
            bucket,
        )


def wait_monitor(encounters: DataFrame, monitor_path: str, run: Run) -> StreamJob:
    """Maintain per-department wait times over 24-hour sliding windows from a stream of silver rows."""
    keys = ["period_start", "department"]
    month = year_month(col("period_start"))
    return upsert_into(
        reports.sliding_waits(encounters), monitor_path, run, keys, month
    )


def _clean(feed: DataFrame) -> DataFrame:
    """Normalise and deduplicate the feed into silver rows.

    Duplicates can arrive arbitrarily late, so the state store retains every distinct fingerprint (but no payloads).
    """
    messages_df = silver.with_fingerprint(
        silver.normalise_bronze(feed.select(*BRONZE_COLUMNS))
    )
    return silver.to_silver(deduplicate_stream(messages_df, FINGERPRINT_COLUMN))
