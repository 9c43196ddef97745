"""Peak counts of concurrently waiting patients, which determine staffing needs but are hidden by averages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from wardline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    to_epoch_micros,
    from_epoch_micros,
    next_midnight,
)
from wardline.operators.ordering import running_totals
from wardline.operators.reshape import stack_cases

# Exceeds any realistic date range, but can still be added to a timestamp without overflow.
_MAX_WAIT_MICROS = 2.0**62


def daily_peak_waiting(silver_df: DataFrame) -> DataFrame:
    """Return the peak number of waiting patients, and when it was first reached, for each department and day.

    Only days with arrivals or waiting patients are included. A patient counts on every day their wait overlaps, up to
    the day after the last arrival in the data. Encounters missing a timestamp or wait time are dropped. Arrivals and
    departures are netted per timestamp and accumulated as a running total, which avoids a self-join.
    """
    valid_df = silver_df.dropna(subset=["event_datetime", "wait_time_minutes"])
    arrival_time = to_epoch_micros(col("event_datetime"))
    event_time = col("time")
    wait_micros = ceil(
        least(col("wait_time_minutes") * MICROS_PER_MINUTE, lit(_MAX_WAIT_MICROS))
    )
    net_changes_df = (
        valid_df.select(
            "department",
            stack_cases(
                "change",
                {1: {"time": arrival_time}, -1: {"time": arrival_time + wait_micros}},
            ),
        )
        .groupBy("department", "time")
        .agg(
            F.sum("change").alias("net"), count_if(col("change") == 1).alias("arrivals")
        )
    )
    cutoff_time = (
        lit(valid_df.agg(next_midnight(F.max(arrival_time))).first()[0]).cast("long")
        + MICROS_PER_DAY
    )

    # Carry the waiting count forward to every midnight between consecutive events.
    range_start = next_midnight(col("time_before"))
    range_end = least(event_time, cutoff_time) - 1
    midnights = when(
        (col("net_before") > 0) & (range_start <= range_end),
        sequence(range_start, range_end, lit(MICROS_PER_DAY)),
    )
    is_event = col("at") == event_time
    waiting_count = col("net_before") + when(is_event, col("net")).otherwise(0)
    return (
        running_totals(
            net_changes_df,
            ["department"],
            ["time"],
            ["net"],
            maxima=["time"],
            along=event_time,
        )
        .withColumn(
            "at", explode(array_append(midnights.otherwise(array()), event_time))
        )
        .filter(col("at") < cutoff_time)
        .groupBy(
            "department", from_epoch_micros(col("at")).cast("date").alias("event_date")
        )
        .agg(
            F.sum(when(is_event, col("arrivals")).otherwise(0)).alias("arrivals"),
            F.max(waiting_count).alias("peak_waiting"),
            from_epoch_micros(min_by("at", struct(-waiting_count, "at"))).alias(
                "peak_at"
            ),
        )
        .filter("arrivals > 0 OR peak_waiting > 0")
    )
