"""Timezone-naive timestamp helpers. No time zone conversion is applied, so daylight saving cannot shift values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    month,
    pmod,
    trunc,
    when,
    window,
    year,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to microseconds since 1970-01-01 00:00:00."""
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timezone-naive timestamp; the inverse of ``to_epoch_micros``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def next_midnight(micros: Column) -> Column:
    """Return the first midnight strictly after the given time. Input and output are in epoch microseconds."""
    return micros - pmod(micros, lit(MICROS_PER_DAY)) + MICROS_PER_DAY


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Uses a time window, and Spark allows only one per ``select``."""
    # A window needs only arithmetic, not calendar logic. It drops null timestamps, so use the epoch as a placeholder.
    hour_window = window(
        coalesce(timestamp.cast("timestamp_ntz"), expr(_EPOCH)), "1 hour"
    )
    return when(timestamp.isNotNull(), hour_window["start"])


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def year_month(timestamp: Column) -> Column:
    """Convert a timestamp or date to a sortable yyyyMM integer such as 202403."""
    return year(timestamp) * 100 + month(timestamp)
