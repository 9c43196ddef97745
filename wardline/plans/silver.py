"""Bronze-to-silver cleaning of encounters.

There is no encounter key, so deduplication compares whole rows. It runs after missing-value markers are
converted to null and the merged timestamp is parsed, but before any other string is changed: '5' and '5.0'
indicate separate entries, not a resent row. Extra columns are included in the comparison and passed through.
``normalise_bronze`` and ``to_silver`` are row-level transformations, so they also support streaming. Timestamps
are parsed with the formats in ``layouts``, defaulting to those configured on the session.

Every load and micro-batch uses the same large column expressions, so these are cached.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    hour,
    lit,
    month,
    sha2,
    struct,
    to_json,
    unhex,
    weekday,
)

from wardline.functions.numbers import Bounds, failed_check_names, parse_number
from wardline.functions.text import (
    flag_to_label,
    normalize_flag,
    null_if_missing_marker,
    to_category,
)
from wardline.functions.time_layouts import parse_time
from wardline.operators.reshape import exact_name, with_columns_no_pushdown
from wardline.schemas import (
    FINGERPRINT_COLUMN,
    FINGERPRINT_BYTES,
    RAW_COLUMNS,
    SILVER_COLUMNS,
)
from wardline.session import time_layouts

# Valid range for each numeric column, in the order the checks are reported.
VALID_RANGES = {
    "age": Bounds(0, 120),
    "wait_time_minutes": Bounds(low=0),
    "satisfaction_score": Bounds(0, 10),
}

_SILVER_NAMES = {column.bronze: column.silver for column in RAW_COLUMNS}


def clean_encounters(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze rows, cast them to the silver schema and drop those that fail the range checks."""
    return to_silver(normalise_bronze(bronze).distinct())


def clean_for_storage(bronze: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
    """Clean as ``clean_encounters`` does, adding the row fingerprint used to deduplicate later loads."""
    return to_silver(
        with_fingerprint(normalise_bronze(bronze, layouts).distinct()), layouts
    )


def clean_without_deduplication(bronze: DataFrame) -> DataFrame:
    """Clean as ``clean_encounters`` does but skip its shuffle, for consumers unaffected by duplicates."""
    return to_silver(normalise_bronze(bronze))


def normalise_bronze(bronze: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
    """Rename bronze columns to their silver names and normalise the values for deduplication."""
    layouts = tuple(layouts) or time_layouts(bronze.sparkSession)
    return bronze.select(
        *[
            _normalise_column(name, data_type, layouts)
            for name, data_type in bronze.dtypes
        ]
    )


def count_duplicates(bronze: DataFrame) -> DataFrame:
    """Return each distinct normalised row with its number of occurrences."""
    normalised = normalise_bronze(bronze)
    return normalised.groupBy(*map(exact_name, normalised.columns)).agg(
        count("*").alias("copies")
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add each normalised row's SHA-256, truncated to 128 bits. Column order and null extra columns are ignored."""
    row_json = to_json(
        struct(*map(exact_name, sorted(df.columns))), {"ignoreNullFields": "true"}
    )
    return df.withColumn(
        FINGERPRINT_COLUMN, unhex(sha2(row_json, 256).substr(1, 2 * FINGERPRINT_BYTES))
    )


def to_silver(df: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
    """Cast normalised rows to the silver schema and drop those that fail the range checks."""
    return cast_to_silver_schema(df, layouts).filter(~breaks_a_range())


def cast_to_silver_schema(df: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
    """Cast normalised rows to the silver schema without applying the range checks."""
    parsed = with_columns_no_pushdown(df, _parse_numeric_columns()).withColumns(
        _parse_text_columns(tuple(layouts) or time_layouts(df.sparkSession))
    )
    extra_columns = [
        name for name in df.columns if name not in (*SILVER_COLUMNS, "admitted_raw")
    ]
    return parsed.withColumns(_derive_columns()).select(
        *SILVER_COLUMNS, *map(exact_name, extra_columns)
    )


def arrival_time(date_column: str, time_column: str, layouts: Sequence[str]) -> Column:
    """Parse the separate date and time fields into a timestamp, the fallback for an unparseable merged timestamp."""
    return parse_time(concat(date_column, lit(" "), time_column), layouts)


def range_violations() -> dict[str, Column]:
    """Return an out-of-range predicate for each parsed numeric column. Nulls pass the checks."""
    return {name: bounds.exclude(col(name)) for name, bounds in VALID_RANGES.items()}


@cache
def breaks_a_range() -> Column:
    """Return whether a typed row fails any range check and is therefore excluded from silver."""
    return greatest(*range_violations().values())


def rejected_encounters(bronze: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
    """Return the distinct rows rejected by the range checks, each with all of its failed rules.

    Duplicates fail the same rules, so filtering can precede deduplication and only the few rejected rows are shuffled.
    """
    is_rejected = greatest(
        *[
            VALID_RANGES[name].exclude(number)
            for name, number in _parse_numeric_columns().items()
        ]
    )
    rejected = cast_to_silver_schema(
        normalise_bronze(bronze, layouts).filter(is_rejected).distinct(), layouts
    )
    failed_rules = failed_check_names(range_violations()).alias("failed_rules")
    return rejected.select(
        "patient_id", "event_datetime", "department", *VALID_RANGES, failed_rules
    )


@cache
def _normalise_column(name: str, data_type: str, layouts: tuple[str, ...]) -> Column:
    value = exact_name(name)
    if name == "merged":
        value = parse_time(value, layouts)
    elif data_type == "string":
        value = null_if_missing_marker(value)
    return value.alias(_SILVER_NAMES.get(name, name))


@cache
def _parse_numeric_columns() -> dict[str, Column]:
    return {name: parse_number(col(name)) for name in VALID_RANGES}


@cache
def _parse_text_columns(layouts: tuple[str, ...]) -> dict[str, Column]:
    return {
        **{name: to_category(col(name)) for name in ("gender", "race", "department")},
        "admitted_raw": normalize_flag(col("admitted_raw")),
        "arrival_datetime": arrival_time("admission_date", "admission_time", layouts),
    }


@cache
def _derive_columns() -> dict[str, Column]:
    event_time = coalesce("merged_datetime", "arrival_datetime")
    return {
        "event_datetime": event_time,
        "event_date": event_time.cast("date"),
        "event_hour": hour(event_time),
        "event_dayofweek": weekday(event_time),
        "event_month": month(event_time),
        "admitted": flag_to_label(col("admitted_raw")),
    }
