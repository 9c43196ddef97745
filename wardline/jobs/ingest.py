"""Ingest raw encounters into the silver table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from wardline.operators.joins import lookup_join
from wardline.plans import deliveries as delivered
from wardline.plans import quality, silver
from wardline.schemas import BRONZE_COLUMNS, DELIVERY_AUDIT, YEAR_COLUMN
from wardline.session import clone_session
from wardline.sources import outputs
from wardline.sources.csv_export import read_export
from wardline.sources.silver_table import append_to_silver, replace_silver
from wardline.sources.tables import read_or_empty, replace_table

logger = logging.getLogger(__name__)


def ingest_export(
    spark: SparkSession,
    export_path: str,
    silver_path: str,
    export_format: str = "csv",
    layouts: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the silver table with the cleaned export and return the written table.

    Logs the label counts and the number of rows without an event time. A missing or malformed export fails the job
    before anything is written. If given, ``layouts`` overrides the session's timestamp formats and parse statistics
    are also logged, which costs an extra scan.
    """
    outputs.require_no_overlap(spark, silver_path, export_path)
    bronze = read_export(clone_session(spark), export_path, export_format)
    write_metrics = Observation()
    written_df = replace_silver(
        silver.clean_for_storage(bronze, layouts), silver_path, write_metrics
    )
    *label_counts, undated_count = write_metrics.get.values()
    logger.info(
        "Wrote %d silver rows: %d admitted, %d not admitted, %d unlabelled",
        sum(label_counts),
        *label_counts
    )
    logger.log(
        logging.WARNING if 2 * undated_count > sum(label_counts) else logging.INFO,
        "%d rows have no event time",
        undated_count,
    )
    for parse_stats in (
        quality.time_readability(bronze, layouts).collect() if layouts else []
    ):
        logger.info("Times in %s: %d read, %d missing, %d unreadable", *parse_stats)
    return spark.read.schema(written_df.schema).parquet(silver_path).drop(YEAR_COLUMN)


def quarantine_rejected(
    bronze: DataFrame, quarantine_path: str, layouts: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the quarantine table with the rows that fail the range checks and return the written table."""
    return replace_table(silver.rejected_encounters(bronze, layouts), quarantine_path)


def merge_load(bronze: DataFrame, silver_path: str) -> None:
    """Merge a batch of new and re-sent bronze rows into silver. Existing rows are never updated or duplicated."""
    append_to_silver(silver.clean_for_storage(bronze), silver_path)


def merge_feed(messages: DataFrame, silver_path: str) -> None:
    """Run ``merge_load`` on feed messages, dropping the message id and send time, which are only transport metadata."""
    merge_load(messages.select(*BRONZE_COLUMNS), silver_path)


def ingest_deliveries(deliveries: DataFrame, silver_path: str, audit_path: str) -> None:
    """Ingest delivered files that have no audit record yet and append one for each, including rejected files.

    The audit table is written last, so an audit record guarantees that the delivery's silver write completed.
    """
    audited_ids = read_audit(deliveries.sparkSession, audit_path).select("file_id")
    redelivered_ids = deliveries.select("file_id").join(audited_ids, "file_id", "semi")
    pending_df = (
        lookup_join(deliveries, redelivered_ids, ["file_id"], "anti")
        if audited_ids.inputFiles()
        else deliveries
    )
    validated_df = delivered.validate_deliveries(pending_df)
    cleaned_df = append_to_silver(
        delivered.clean_deliveries(validated_df), silver_path, source_id="file_id"
    )
    delivered.audit(validated_df, cleaned_df).write.mode("append").parquet(audit_path)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """Read the delivery audit table, or return an empty DataFrame if it does not exist yet."""
    return read_or_empty(spark, audit_path, DELIVERY_AUDIT)
