"""Publish a pseudonymised extract and purge the encounters of inactive patients."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wardline.errors import SettingError
from wardline.operators.staging import checkpoint_and_measure
from wardline.plans import gold, privacy
from wardline.schemas import FACT, SILVER
from wardline.session import map_concurrently
from wardline.sources import outputs, paths
from wardline.sources.purge import StagedPurge
from wardline.sources.silver_table import read_silver
from wardline.sources.tables import read_table, replace_table
from wardline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RETENTION_AUDIT = "retention_audit"


def publish_extract(
    spark: SparkSession,
    silver_path: str,
    extract_path: str,
    secret: str,
    min_group_size: int = privacy.MIN_GROUP_SIZE,
) -> DataFrame:
    """Overwrite the analyst extract, log masking counts and return the written table.

    The secret is not written with the extract, but it can be recovered from the query plans in Spark's logs.
    """
    if not secret:
        raise SettingError("A pseudonymised extract needs a secret")
    outputs.require_no_overlap(spark, extract_path, silver_path)
    extract_df = privacy.pseudonymised_extract(
        read_silver(spark, silver_path), secret, min_group_size
    )
    written_df = replace_table(extract_df, extract_path)
    counts = written_df.agg(
        count("*"), count_if("masked"), count_if(col("patient_key").isNull())
    ).first()
    logger.info("Published %d rows: %d masked, %d without a patient", *counts)
    return written_df


def apply_retention(
    spark: SparkSession,
    silver_path: str,
    warehouse_path: str,
    cutoff: date,
    database: str | None = None,
) -> DataFrame:
    """Purge encounters whose last contact predates the cutoff from silver and the fact table, and return silver.

    Dimensions and marts contain no patient-level data and are left unchanged. Each run adds one record per table to
    the warehouse's ``retention_audit``. Purges left pending by an interrupted run are completed first.
    """
    warehouse = Warehouse(spark, warehouse_path, database)
    warehouse.require_complete()
    purges = [
        StagedPurge(spark, silver_path),
        StagedPurge(spark, warehouse.path(gold.ENCOUNTER_FACT)),
    ]
    _finalize_purges(purges, warehouse)

    silver = read_table(
        spark, purges[0].location, SILVER, "Silver table", mergeSchema=True
    )
    fact = read_table(spark, purges[1].location, FACT, "Encounter fact")
    # Either table may contain a patient's latest visit, and both must retain the same patients.
    contacts_df = silver.select("patient_id", "event_date").union(
        fact.select("patient_id", "date_id")
    )
    inactive_patients = checkpoint_and_measure(
        privacy.find_inactive_patients(contacts_df, lit(cutoff))
    )
    tables = [("silver", silver, "event_date"), (gold.ENCOUNTER_FACT, fact, "date_id")]
    for purge, (table_name, df, date_column) in zip(purges, tables):
        if df.isEmpty():
            continue
        audit_fields = {
            "purge_id": f"p{uuid.uuid4().hex}",
            "table_name": table_name,
            "cutoff": cutoff,
        }
        flagged_df = privacy.with_expiry(
            df, date_column, inactive_patients, lit(cutoff)
        )
        purge.stage(
            flagged_df,
            privacy.EXPIRED,
            *[lit(value).alias(field) for field, value in audit_fields.items()],
        )
    _finalize_purges(purges, warehouse)
    return read_silver(spark, silver_path)


def _finalize_purges(purges: list[StagedPurge], warehouse: Warehouse) -> None:
    def finalize_purge(purge: StagedPurge) -> None:
        if not purge.is_pending:
            return
        counts_df = purge.apply()
        totals = [F.sum(name).alias(name) for name in ("deleted_rows", "kept_rows")]
        audit_path = paths.join(
            warehouse.path(RETENTION_AUDIT), f"purge_id={counts_df.first().purge_id}"
        )
        audit_record = replace_table(
            counts_df.groupBy("table_name", "cutoff").agg(*totals), audit_path
        ).first()
        logger.info("%s, cutoff %s: %d rows deleted, %d kept", *audit_record)
        purge.complete()

    map_concurrently(warehouse.spark, finalize_purge, purges)
    warehouse.refresh(gold.ENCOUNTER_FACT)
