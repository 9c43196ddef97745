"""Read and write the silver table: Parquet, partitioned by encounter year and sorted by date within each file.

Every task holds encounters from all dates, so finer partitioning would need either a second shuffle or one
small file per task and month. Sorted files allow data skipping by date without either cost.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    lit,
    when,
    year,
    zeroifnull,
)

from wardline.functions.times import month_start
from wardline.operators.joins import find_new_rows
from wardline.operators.staging import BYTES_PER_VALUE, checkpoint
from wardline.schemas import (
    FINGERPRINT_COLUMN,
    FINGERPRINT_BYTES,
    SILVER,
    SILVER_COLUMNS,
    YEAR_COLUMN,
)
from wardline.sources import outputs, paths
from wardline.sources.tables import read_table, replace_table, require_columns

_DESCRIPTION = "Silver table"
_DATA_FILE_GLOB = "{*,*=*/*}.parquet"
_BYTES_PER_KEY = FINGERPRINT_BYTES + BYTES_PER_VALUE


def read_silver(
    spark: SparkSession, location: str, extra_columns: bool = False
) -> DataFrame:
    """Read the encounters in a silver table. ``extra_columns`` requires schema merging, which opens every file."""
    df = read_table(spark, location, SILVER, _DESCRIPTION, mergeSchema=extra_columns)
    return (
        df.drop(FINGERPRINT_COLUMN, YEAR_COLUMN)
        if extra_columns
        else df.select(*SILVER_COLUMNS)
    )


def with_year(df: DataFrame, date_column: str = "event_date") -> DataFrame:
    """Add the year partition column, using 0 for null dates."""
    return df.withColumn(YEAR_COLUMN, zeroifnull(year(date_column)))


def replace_silver(
    df: DataFrame, location: str, observation: Observation | None = None
) -> DataFrame:
    """Overwrite the silver table and read it back without the fingerprint and year columns.

    ``observation`` collects the counts of admitted, not admitted, unlabelled and undated rows written.
    """
    sorted_df = _sort_for_write(with_year(df))
    return replace_table(
        _observe_counts(sorted_df, observation) if observation else sorted_df,
        location,
        [YEAR_COLUMN],
    ).drop(FINGERPRINT_COLUMN, YEAR_COLUMN)


def append_to_silver(
    df: DataFrame, location: str, source_id: str | None = None
) -> DataFrame:
    """Append rows whose fingerprint is not yet in the table, and return all input rows, checkpointed.

    The append is idempotent: a retry skips any rows written by an interrupted attempt. Only existing
    fingerprints are read, limited to the load's date range and, if a ``source_id`` column is given, to the
    load's range of values in that column.
    """
    outputs.require_appendable(df.sparkSession, location)
    new_df = incoming_df = checkpoint(with_year(df))
    if paths.exists(df.sparkSession, paths.join(location, _DATA_FILE_GLOB)):
        existing_df = read_table(df.sparkSession, location, SILVER, _DESCRIPTION)
        require_columns(
            existing_df.columns,
            filter(None, [FINGERPRINT_COLUMN, YEAR_COLUMN, source_id]),
            _DESCRIPTION,
        )
        new_df = _filter_new_rows(
            incoming_df, existing_df, col(source_id) if source_id else lit(0)
        )
    _sort_for_write(new_df).write.mode("append").partitionBy(YEAR_COLUMN).parquet(
        location
    )
    return incoming_df


def _filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, source_id: Column
) -> DataFrame:
    event_date = col("event_date")
    stats = incoming_df.agg(
        count("*").alias("rows"),
        collect_set(YEAR_COLUMN).alias("years"),
        # String bounds and a month-start lower bound are pushed down without shifting, even for pre-Gregorian dates.
        array(F.min(month_start(event_date)), F.max(event_date))
        .cast("array<string>")
        .alias("days"),
        array(F.min(source_id), F.max(source_id)).alias("sources"),
    ).first()
    in_date_range = col(YEAR_COLUMN).isin(stats.years) & (
        event_date.between(*stats.days) | event_date.isNull()
    )
    candidates_df = existing_df.filter(
        in_date_range & source_id.between(*stats.sources)
    )
    return find_new_rows(
        incoming_df,
        candidates_df,
        FINGERPRINT_COLUMN,
        key_bytes=stats.rows * _BYTES_PER_KEY,
    )


def _observe_counts(df: DataFrame, observation: Observation) -> DataFrame:
    conditions = {
        "admitted": col("admitted") == 1,
        "not_admitted": col("admitted") == 0,
        "unlabelled": col("admitted").isNull(),
        "undated": col("event_date").isNull(),
    }
    # Avoid count_if: Spark would copy every row to add the conditions as columns, and again to drop them.
    return df.observe(
        observation,
        *[
            count(when(condition, 1)).alias(name)
            for name, condition in conditions.items()
        ]
    )


def _sort_for_write(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(YEAR_COLUMN, "event_date")
