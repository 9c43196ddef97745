"""Data quality reports on a bronze table, showing what cleaning will drop and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, when

from wardline.functions.numbers import parse_number
from wardline.functions.text import (
    flag_to_label,
    normalize_flag,
    is_missing_marker,
    null_if_missing_marker,
    strip,
)
from wardline.functions.time_layouts import parse_time
from wardline.operators.reshape import stack_cases, fill_missing_labels
from wardline.plans import silver
from wardline.schemas import BRONZE_COLUMNS, RAW_COLUMNS
from wardline.session import time_layouts


def missing_profile(bronze: DataFrame) -> DataFrame:
    """Count nulls, missing-value markers, present values and whitespace-padded values per column."""
    counts = [count("*").alias("rows")]
    profiles = {}
    for name in BRONZE_COLUMNS:
        text = col(name)
        counts += [
            count(text).alias(f"{name}_filled"),
            count_if(is_missing_marker(text)).alias(f"{name}_markers"),
            count_if(strip(text) != text).alias(f"{name}_padded"),
        ]
        non_null_count = col(f"{name}_filled")
        marker_count = col(f"{name}_markers")
        profiles[name] = {
            "null_rows": col("rows") - non_null_count,
            "marker_rows": marker_count,
            "present_rows": non_null_count - marker_count,
            "padded_rows": col(f"{name}_padded"),
        }
    return bronze.agg(*counts).select(stack_cases("column_name", profiles))


def event_time_sources(bronze: DataFrame) -> DataFrame:
    """Count rows per day by whether the merged timestamp and the separate date and time fields parse and match."""
    formats = time_layouts(bronze.sparkSession)
    timestamps = bronze.select(
        parse_time(col("merged"), formats).alias("merged"),
        silver.arrival_time(
            "patient_admission_date", "patient_admission_time", formats
        ).alias("arrival"),
    )
    merged = col("merged")
    arrival = col("arrival")
    source = (
        when(merged == arrival, "both_agree")
        .when(merged != arrival, "both_differ")
        .when(merged.isNotNull(), "merged_only")
        .when(arrival.isNotNull(), "fallback")
        .otherwise("none")
    )
    event_date = coalesce(merged, arrival).cast("date")
    return timestamps.groupBy(
        event_date.alias("event_date"), source.alias("time_source")
    ).agg(count("*").alias("row_count"))


def time_readability(bronze: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Count parsed, missing and unparseable values for the merged timestamp and for date plus time."""
    columns = "merged", "patient_admission_date", "patient_admission_time"
    merged, admission_date, admission_time = (
        null_if_missing_marker(col(name)) for name in columns
    )
    counts_by_source = {}
    for source, text in {
        "merged": merged,
        "date plus time": concat(admission_date, lit(" "), admission_time),
    }.items():
        parsed = count(parse_time(text, formats))
        present = count(text)
        counts_by_source[source] = {
            "read": parsed,
            "missing": count("*") - present,
            "unreadable": present - parsed,
        }
    return bronze.select(stack_cases("source", counts_by_source))


def numeric_coercion_report(bronze: DataFrame) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per numeric column."""
    numeric_columns = [
        column for column in RAW_COLUMNS if column.silver in silver.VALID_RANGES
    ]
    unpivoted = bronze.select(
        stack_cases(
            "column_name",
            {column.bronze: {"text": col(column.bronze)} for column in numeric_columns},
        )
    )

    # The raw strings have low cardinality, so parse each distinct value only once.
    text = null_if_missing_marker(col("text"))
    number = col("number")
    row_count = col("count")
    value_counts = (
        unpivoted.groupBy("column_name", "text")
        .count()
        .withColumn("number", parse_number(col("text")))
    )
    is_valid = coalesce(
        *[
            when(
                col("column_name") == column.bronze,
                silver.VALID_RANGES[column.silver].contain(number),
            )
            for column in numeric_columns
        ]
    )
    categories = {
        "missing_rows": text.isNull(),
        "unreadable_rows": text.isNotNull() & number.isNull(),
        "out_of_range_rows": ~is_valid,
        "valid_rows": is_valid,
    }
    valid_number = when(is_valid, number)
    report = value_counts.groupBy("column_name").agg(
        *[
            F.sum(when(condition, row_count)).alias(category)
            for category, condition in categories.items()
        ],
        F.min(valid_number).alias("min_valid"),
        F.max(valid_number).alias("max_valid"),
        (F.sum(valid_number * row_count) / F.sum(when(is_valid, row_count))).alias(
            "mean_valid"
        ),
    )
    return fill_missing_labels(
        report, "column_name", [column.bronze for column in numeric_columns]
    ).fillna(0, list(categories))


def flag_spellings(bronze: DataFrame) -> DataFrame:
    """Return each distinct normalised admission flag value with its label and row count."""
    raw_counts = bronze.groupBy("patient_admission_flag").count()
    normalised_flag = normalize_flag(
        null_if_missing_marker(col("patient_admission_flag"))
    )
    return (
        raw_counts.groupBy(normalised_flag.alias("spelling"))
        .agg(F.sum("count").alias("row_count"))
        .select(
            "spelling", flag_to_label(col("spelling")).alias("admitted"), "row_count"
        )
    )


def ingest_audit(bronze: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of raw rows: duplicate, dropped (by first failed check) or retained."""
    violations = silver.range_violations()
    invalid_age = violations["age"]
    invalid_wait = violations["wait_time_minutes"]
    invalid_satisfaction = violations["satisfaction_score"]
    is_valid = ~silver.breaks_a_range()
    admitted = col("admitted")
    raw_rows = coalesce(F.sum("copies"), lit(0))
    return silver.cast_to_silver_schema(silver.count_duplicates(bronze)).agg(
        raw_rows.alias("raw_rows"),
        (raw_rows - count("*")).alias("duplicate_rows"),
        count_if(invalid_age).alias("dropped_age"),
        count_if(~invalid_age & invalid_wait).alias("dropped_wait"),
        count_if(~invalid_age & ~invalid_wait & invalid_satisfaction).alias(
            "dropped_satisfaction"
        ),
        count_if(is_valid).alias("silver_rows"),
        count_if(is_valid & (admitted == 1)).alias("admitted_rows"),
        count_if(is_valid & (admitted == 0)).alias("not_admitted_rows"),
        count_if(is_valid & admitted.isNull()).alias("unlabelled_rows"),
    )
