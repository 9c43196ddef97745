"""Operational reports over silver encounters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    when,
    window,
    xxhash64,
    year,
)

from wardline.functions.measures import (
    MEAN_SOURCE_COLUMNS,
    MEASURE_COLUMNS,
    means_from_totals,
    measure_aggs,
    rollup_aggs,
    additive_aggs,
)
from wardline.operators.joins import lookup_join
from wardline.operators.reshape import stack_cases
from wardline.operators.staging import checkpoint
from wardline.plans import gold

# 2^14 registers give a standard error of 0.8 percent in 8 KB per group.
_HLL_PRECISION_BITS = 14


def monthly_department_measures(silver: DataFrame) -> DataFrame:
    """Aggregate measures by calendar month and named department, with each department's share of monthly volume."""
    month_columns = [
        year("event_date").cast("long").alias("year"),
        F.month("event_date").cast("long").alias("month"),
    ]
    # Checkpoint to scan the encounters only once. Keep null dates until department IDs are assigned.
    aggregated = checkpoint(
        silver.groupBy(*month_columns, "department").agg(*measure_aggs())
    )
    reportable = aggregated.filter(col("year").isNotNull() & gold.is_named_department())
    month_totals = reportable.groupBy("year", "month").agg(
        F.sum("total_encounters").alias("month_encounters")
    )
    with_ids = gold.with_department_id(
        reportable, gold.department_dimension(aggregated)
    )
    share = (col("total_encounters") / col("month_encounters")).alias("share_of_month")
    return lookup_join(with_ids, month_totals, ["year", "month"]).select(
        "year", "month", "department_id", "department", *MEASURE_COLUMNS, share
    )


def weekly_trend(silver: DataFrame) -> DataFrame:
    """Compute volume, mean wait and admission rate over a rolling window of seven calendar days ending on each day."""
    daily_totals = (
        silver.filter(col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(*additive_aggs())
    )
    event_date = col("event_date")
    exploded = daily_totals.withColumn(
        "week_end",
        explode(array(*[date_add(event_date, offset) for offset in range(7)])),
    )
    rolling_totals = exploded.groupBy("week_end").agg(
        F.max(when(event_date == col("week_end"), col("total_encounters"))).alias(
            "day_encounters"
        ),
        *rollup_aggs(),
    )
    means = means_from_totals()
    return rolling_totals.filter(col("day_encounters").isNotNull()).select(
        col("week_end").alias("event_date"),
        col("day_encounters").alias("total_encounters"),
        col("total_encounters").alias("week_encounters"),
        means["avg_wait_time_minutes"].alias("week_avg_wait_time_minutes"),
        means["admission_rate"].alias("week_admission_rate"),
    )


def sliding_waits(silver: DataFrame) -> DataFrame:
    """Aggregate wait times per department over 24-hour windows sliding every six hours. Supports streaming."""
    return (
        silver.groupBy(window("event_datetime", "24 hours", "6 hours"), "department")
        .agg(
            count("*").alias("total_encounters"),
            avg("wait_time_minutes").alias("avg_wait_time_minutes"),
            F.max("wait_time_minutes").alias("max_wait_time_minutes"),
        )
        .select(col("window.start").alias("period_start"), "*")
        .drop("window")
    )


def time_patterns(silver: DataFrame) -> DataFrame:
    """Aggregate measures by hour, by weekday and by month of the year."""
    return measures_by_feature(
        silver,
        {name: col(name) for name in ("event_hour", "event_dayofweek", "event_month")},
    )


def demographics(silver: DataFrame) -> DataFrame:
    """Aggregate measures by gender, by race and by ten-year age band."""
    return measures_by_feature(
        silver,
        {"gender": col("gender"), "race": col("race"), "age_decade": age_decade()},
    )


def age_decade() -> Column:
    """Return the age rounded down to a multiple of ten, as a string."""
    return (floor(floor("age") / 10) * 10).cast("string")


def measures_by_feature(silver: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Aggregate measures by each feature independently, using one scan and one shuffle."""
    feature_values = stack_cases(
        "feature", {name: {"value": value} for name, value in features.items()}
    )
    return (
        silver.select(feature_values, *MEAN_SOURCE_COLUMNS.values())
        .groupBy("feature", "value")
        .agg(*measure_aggs())
    )


def approx_distinct_patients(silver: DataFrame) -> DataFrame:
    """Count encounters and estimate distinct patients per department, per month and overall."""
    # Hash the IDs first because the HLL sketch ignores empty strings.
    patient_hash = when(col("patient_id").isNotNull(), xxhash64("patient_id")).alias(
        "patient"
    )
    month = substring(col("event_date").cast("string"), 1, 7)
    levels = stack_cases(
        "level", {"department": {"value": col("department")}, "month": {"value": month}}
    )
    sketches = checkpoint(
        silver.select(levels, patient_hash)
        .groupBy("level", "value")
        .agg(
            count("*").alias("total_encounters"),
            hll_sketch_agg("patient", _HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    overall = sketches.filter(col("level") == "month").agg(
        lit("all").alias("level"),
        coalesce(F.sum("total_encounters"), lit(0)).alias("total_encounters"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "level",
        "value",
        "total_encounters",
        hll_sketch_estimate("sketch").alias("patients"),
    )
