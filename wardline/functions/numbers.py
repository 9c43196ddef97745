"""Numeric parsing, range checks and safe division."""

import sys
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    nanvl,
    try_divide,
    when,
)

# A cast alone would also accept '3d', '52F', hexadecimal, 'NaN' and 'Infinity'.
_DECIMAL_NUMBER = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


class Bounds(NamedTuple):
    """An inclusive range of finite numbers."""

    low: float = -sys.float_info.max
    high: float = sys.float_info.max

    def contain(self, value: Column) -> Column:
        """Check whether the value is in range. Returns false for NaN and infinity, and null for null input."""
        return value.between(self.low, self.high)

    def exclude(self, value: Column) -> Column:
        """Check whether the value is non-null and out of range. Never returns null."""
        return self.contain(value).eqNullSafe(False)


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal string as a double, returning null if it is invalid or not finite."""
    value = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_NUMBER) & (F.abs(value) <= sys.float_info.max), value
    )


def null_if_nan(value: Column) -> Column:
    """Cast to double and replace NaN with null, since other tools may write NaN for missing values."""
    return nanvl(value.cast("double"), lit(None))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def failed_check_names(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the names of the failed checks in input order, or an empty array if none failed."""
    return array_compact(
        array(
            *[when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
