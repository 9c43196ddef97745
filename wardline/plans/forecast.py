"""Forecast daily encounter volume.

A day's forecast is the product of the recent weekly volume, its weekday's typical share of the week, and a damped
seasonal factor from the same weeks a year earlier. All components use per-weekday medians, which makes the
forecast robust to spikes and outages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    greatest,
    least,
    lit,
    median,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from wardline.operators.reshape import stack_cases
from wardline.operators.staging import checkpoint

HORIZON_DAYS = 28

_PROFILE_DAYS = 12 * 7
_YEAR_DAYS = 52 * 7
_MAX_SEASONAL_FACTOR = 1.25
_SCHEMA = "event_date date, phase string, actual_encounters bigint, forecast_encounters double"


def forecast_daily_volume(silver: DataFrame) -> DataFrame:
    """Forecast the next 28 days (phase 'future') and the last 28 (phase 'backtest', using only earlier data).

    Returns an empty DataFrame if the series is too short to backtest.
    """
    counts_df = checkpoint(
        silver.filter(col("event_date").isNotNull()).groupBy("event_date").count()
    )
    epoch_day = unix_date("event_date")
    first_day, last_day = counts_df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    if first_day is None or last_day - first_day + 1 < 2 * HORIZON_DAYS:
        return silver.sparkSession.createDataFrame([], _SCHEMA)

    days_after_last = epoch_day - last_day
    phases = {
        "backtest": {"lead": days_after_last + HORIZON_DAYS - 1},
        "future": {"lead": days_after_last - 1},
    }
    weekday = F.weekday("event_date").alias("weekday")
    days_df = _build_date_spine(counts_df, first_day, last_day).select(
        "*", weekday, stack_cases("phase", phases)
    )
    return (
        days_df.filter(col("lead").between(0, HORIZON_DAYS - 1))
        .join(broadcast(_forecast_by_weekday(days_df)), ["phase", "weekday"])
        .select("event_date", "phase", "actual_encounters", "forecast_encounters")
    )


def _build_date_spine(counts_df: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Return one row per day through the horizon, with 0 for past days without encounters and null for future days."""
    epoch_days_df = counts_df.sparkSession.range(first_day, last_day + HORIZON_DAYS + 1)
    spine_df = epoch_days_df.withColumn(
        "event_date", date_from_unix_date(col("id").cast("int"))
    )
    actual = when(col("id") <= last_day, coalesce("count", lit(0)))
    return spine_df.join(counts_df, "event_date", "left").select(
        "event_date", actual.alias("actual_encounters")
    )


def _forecast_by_weekday(days_df: DataFrame) -> DataFrame:
    """Compute one forecast per phase and weekday from the days before the phase starts (negative ``lead``)."""

    def median_volume(start: int, length: int) -> Column:
        return median(
            when(
                col("lead").between(start, start + length - 1), col("actual_encounters")
            )
        )

    def weekly_sum(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("phase"))

    has_last_year = F.min("lead") < 7 - _YEAR_DAYS - HORIZON_DAYS
    medians_df = days_df.groupBy("phase", "weekday").agg(
        median_volume(-HORIZON_DAYS, HORIZON_DAYS).alias("recent"),
        median_volume(-_PROFILE_DAYS, _PROFILE_DAYS).alias("profile"),
        when(
            has_last_year, median_volume(-_YEAR_DAYS - HORIZON_DAYS, HORIZON_DAYS)
        ).alias("last_year_before"),
        when(has_last_year, median_volume(-_YEAR_DAYS, HORIZON_DAYS)).alias(
            "last_year_after"
        ),
    )
    baseline = coalesce(
        weekly_sum("recent") * try_divide(col("profile"), weekly_sum("profile")),
        col("recent"),
    )
    seasonality = coalesce(
        try_divide(weekly_sum("last_year_after"), weekly_sum("last_year_before")),
        lit(1.0),
    )
    clamped_factor = least(
        greatest(seasonality, lit(1 / _MAX_SEASONAL_FACTOR)), lit(_MAX_SEASONAL_FACTOR)
    )
    return medians_df.select(
        "phase",
        "weekday",
        (baseline * sqrt(clamped_factor)).alias("forecast_encounters"),
    )
