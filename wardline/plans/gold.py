"""Build the gold layer: the star schema and its two data marts.

Department names are free text, so their cardinality is never assumed to be low.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    dayofweek,
    desc_nulls_last,
    lit,
    lower,
    month,
    trim,
    when,
    year,
)

from wardline.functions.measures import MEASURE_COLUMNS, measure_aggs
from wardline.functions.text import MISSING_CATEGORY
from wardline.operators.joins import lookup_join
from wardline.operators.ordering import running_totals, with_position
from wardline.schemas import FACT

# Warehouse table names.
DATE_DIMENSION = "dim_date"
DEPARTMENT_DIMENSION = "dim_department"
ENCOUNTER_FACT = "fact_encounter"
DAILY_MART = "gold_daily_volume"
DEPARTMENT_MART = "gold_department_waits"
TABLES = (
    DATE_DIMENSION,
    DEPARTMENT_DIMENSION,
    ENCOUNTER_FACT,
    DAILY_MART,
    DEPARTMENT_MART,
)


def is_named_department() -> Column:
    """Return true unless ``department`` is null or the missing-referral placeholder. The result is never null."""
    return coalesce(lower(trim("department")) != MISSING_CATEGORY, lit(False))


def date_dimension(df: DataFrame) -> DataFrame:
    """Build the date dimension from distinct ``event_date`` values. Unlike in silver, Sunday is weekday 0."""
    day = col("event_date")
    parts = {
        "year": year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "day_of_week": dayofweek(day) - 1,
    }
    days_df = df.select(day).filter(day.isNotNull()).distinct()
    return days_df.select(
        day.alias("date_id"),
        *[part.cast("long").alias(name) for name, part in parts.items()]
    )


def distinct_departments(df: DataFrame) -> DataFrame:
    """Return the distinct departments, excluding missing referrals."""
    return df.select("department").distinct().filter(is_named_department())


def department_dimension(df: DataFrame) -> DataFrame:
    """Build the department dimension, assigning surrogate keys from 1 in code-point order."""
    return with_position(distinct_departments(df), ["department"], "department_id")


def new_departments(dim_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the departments in ``df`` that are not yet in the dimension, with ids continuing from its maximum."""
    max_id = dim_df.agg(F.max("department_id")).first()[0] or 0
    new_df = distinct_departments(df).join(dim_df, "department", "anti")
    numbered_df = with_position(new_df, ["department"], "department_id")
    return numbered_df.withColumn("department_id", col("department_id") + max_id)


def with_department_id(df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Add ``department_id`` from the dimension, or null for unmatched departments."""
    return lookup_join(df, dim_df.select("department", "department_id"), ["department"])


def encounter_fact(silver: DataFrame, dim_df: DataFrame | None = None) -> DataFrame:
    """Build the fact table, one row per encounter. The department dimension is derived from silver if not given."""
    keyed_df = with_department_id(
        silver, department_dimension(silver) if dim_df is None else dim_df
    )
    return keyed_df.withColumn("date_id", col("event_date")).select(
        *[col(field.name).cast(field.dataType) for field in FACT]
    )


def daily_volume(silver: DataFrame) -> DataFrame:
    """Aggregate the measures by day. Encounters with a null date form their own group."""
    return silver.groupBy("event_date").agg(*measure_aggs())


def department_measures(silver: DataFrame) -> DataFrame:
    """Aggregate the measures by department name, including missing referrals."""
    return silver.groupBy("department").agg(*measure_aggs())


def department_waits(silver: DataFrame) -> DataFrame:
    """Build the department mart, ranked by mean wait time. Ids are computed directly to avoid a fact table join."""
    measures_df = department_measures(silver).withColumn(
        "named", is_named_department().cast("int")
    )
    department_id = when(col("named") == 1, col("named_before") + 1).alias(
        "department_id"
    )
    keyed_df = running_totals(measures_df, [], ["department"], ["named"]).select(
        department_id, "department", *MEASURE_COLUMNS
    )
    return with_position(
        keyed_df, [desc_nulls_last("avg_wait_time_minutes"), "department"]
    )


def unmatched_rows(silver: DataFrame) -> DataFrame:
    """Count the encounters that an inner join to the date or department dimension would drop."""
    lacks_date = col("event_date").isNull().alias("lacks_date")
    total_count = silver.agg(count("*")).scalar()
    return (
        silver.groupBy("department", lacks_date)
        .agg(
            (~is_named_department()).alias("lacks_department"),
            count("*").alias("total_encounters"),
        )
        .filter(col("lacks_date") | col("lacks_department"))
        .withColumn("share_of_fact", col("total_encounters") / total_count)
    )


def compare_department_ids(old_dim_df: DataFrame, new_mart_df: DataFrame) -> DataFrame:
    """Compare department ids before and after a warehouse rebuild. A saved model would misinterpret a changed id."""
    old_id = col("old_department_id")
    new_id = col("department_id")
    old_ids_df = old_dim_df.select("department", new_id.alias("old_department_id"))
    return (
        new_mart_df.filter(new_id.isNotNull())
        .join(old_ids_df, "department", "left")
        .select(
            "department",
            old_id,
            new_id.alias("new_department_id"),
            coalesce(old_id != new_id, lit(False)).alias("id_changed"),
            "total_encounters",
        )
    )
