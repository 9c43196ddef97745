"""Incrementally update gold tables from a load of new encounters, without a full rebuild."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, floor, lit, some, when, year
from pyspark.sql.types import StringType, StructField, StructType

from wardline.functions.measures import (
    MEASURE_COLUMNS,
    means_from_totals,
    rollup_aggs,
    additive_aggs,
)
from wardline.plans import gold
from wardline.schemas import DEPARTMENTS
from wardline.sources import paths
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.tables import replace_table

# Name of a table's initial load.
FIRST_LOAD = "history"

_DEPARTMENTS_PER_PARTITION = 1_000_000


def upsert_daily_volume(silver: DataFrame, mart_path: str, load_name: str) -> DataFrame:
    """Upsert a named load of silver encounters into the daily mart, and return the mart rows that have encounters.

    Means are not additive, so daily totals are stored in a ledger partitioned by load name. Days whose measures
    across all loads differ from the mart are upserted. ``change`` is each day's status relative to the initial load:
    'kept', 'updated' or 'inserted'. Rerunning a load overwrites its partition, so retries are idempotent and
    corrections take effect. A day left without encounters is marked 'withdrawn', with a count of 0.
    """
    spark = silver.sparkSession
    ledger_path = paths.join(mart_path, "_ledger", "totals")
    load_totals = silver.groupBy("event_date").agg(
        *additive_aggs(), lit(load_name == FIRST_LOAD).alias("is_first")
    )
    replace_table(
        load_totals, paths.join(ledger_path, f"load={quote(load_name, safe='')}")
    )
    daily_measures = _aggregate_ledger_by_day(
        spark.read.schema(load_totals.schema).parquet(ledger_path)
    )

    mart = KeyedTable(
        spark, mart_path, daily_measures.schema, ["event_date"], year("event_date")
    )
    mart.recover()
    existing = mart.read()
    removed_dates = existing.select("event_date").subtract(
        daily_measures.select("event_date")
    )
    tombstones = removed_dates.withColumns(
        {"total_encounters": lit(0), "change": lit("withdrawn")}
    )
    mart.upsert(
        daily_measures.unionByName(tombstones, allowMissingColumns=True).subtract(
            existing
        )
    )
    return mart.read().filter(col("total_encounters") > 0)


def extend_departments(
    silver: DataFrame, dimension_path: str, load_name: str
) -> DataFrame:
    """Insert new departments with the next surrogate keys and return the dimension. Existing keys never change."""
    schema = StructType([*DEPARTMENTS, StructField("added_by", StringType())])
    partition_expr = floor(col("department_id") / _DEPARTMENTS_PER_PARTITION).cast(
        "int"
    )
    dimension = KeyedTable(
        silver.sparkSession, dimension_path, schema, ["department_id"], partition_expr
    )
    dimension.recover()
    dimension.upsert(
        gold.new_departments(dimension.read(), silver).withColumn(
            "added_by", lit(load_name)
        )
    )
    return dimension.read()


def _aggregate_ledger_by_day(ledger: DataFrame) -> DataFrame:
    change_type = (
        when(every("is_first"), "kept")
        .when(some("is_first"), "updated")
        .otherwise("inserted")
    )
    daily_totals = ledger.groupBy("event_date").agg(
        *rollup_aggs(), change_type.alias("change")
    )
    return daily_totals.withColumns(means_from_totals()).select(
        "event_date", *MEASURE_COLUMNS, "change"
    )
