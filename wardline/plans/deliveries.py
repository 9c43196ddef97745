"""Validate and clean delivered CSV files, one file per row, so that a malformed file does not affect the others.

Streaming rebuilds these plans for every micro-batch, so the larger column expressions are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    count,
    count_if,
    element_at,
    exists,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from wardline.functions import csv_text
from wardline.functions.text import null_if_missing_marker
from wardline.operators.reshape import with_columns_no_pushdown
from wardline.operators.staging import checkpoint
from wardline.plans.silver import clean_for_storage
from wardline.schemas import BRONZE_COLUMNS, REQUIRED_HEADERS

LOADED = "loaded"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"

# Records from files above this size are repartitioned to parallelise parsing and cleaning.
_LARGE_FILE_BYTES = 2 * 1024 * 1024


def check_headers(deliveries_df: DataFrame) -> DataFrame:
    """Validate each file's header and report its column count, missing required columns and extra columns."""
    header = col("header")
    return _with_header(deliveries_df).select(
        "file_id",
        size(header).alias("column_count"),
        "missing_columns",
        F.filter(header, lambda name: ~name.isin(REQUIRED_HEADERS)).alias(
            "extra_columns"
        ),
        (size("missing_columns") == 0).alias("is_valid"),
    )


def validate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Split each file into ``records`` (header first) and add any rejection ``reason``. Content is read only here."""
    files_df = with_columns_no_pushdown(
        _with_header(deliveries_df), {"records": csv_text.records(col("content"))}
    )
    validation_cols = {
        "reason": _rejection_reason(),
        "is_large": octet_length("content") > _LARGE_FILE_BYTES,
    }
    return checkpoint(files_df.withColumns(validation_cols).drop("content"))


def bronze_records(deliveries_df: DataFrame) -> DataFrame:
    """Parse accepted files into bronze rows, numbered from 1 within each file."""
    value_cols = [
        null_if_missing_marker(value).alias(name)
        for name, value in _required_values().items()
    ]
    record_no = (col("index").cast("long") + 1).alias("record_no")
    return _explode_records(validate_deliveries(deliveries_df)).select(
        "file_id", record_no, *value_cols
    )


def clean_deliveries(validated_df: DataFrame) -> DataFrame:
    """Clean accepted files into silver rows, keeping ``file_id`` and any ``extra_columns`` as name/value pairs."""
    bronze_df = _explode_records(validated_df).withColumns(
        {**_required_values(), "extra_columns": _extra_values()}
    )
    return clean_for_storage(
        bronze_df.select("file_id", *BRONZE_COLUMNS, "extra_columns")
    )


def audit(validated_df: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one audit row per file with its status, rejection reason, and record and silver row counts."""
    is_accepted = col("reason").isNull()
    status = (
        when(is_accepted, LOADED)
        .when(size("missing_columns") > 0, BAD_HEADER)
        .otherwise(MALFORMED)
    )
    record_count = when(is_accepted, size("records") - 1).cast("long")
    files_df = validated_df.select(
        "file_id",
        "file_name",
        status.alias("status"),
        "reason",
        "missing_columns",
        record_count.alias("records"),
    )
    row_counts_df = silver.groupBy("file_id").agg(
        count("*").alias("silver_rows"),
        count_if(col("admitted").isNull()).alias("unlabelled_rows"),
    )
    return files_df.join(row_counts_df, "file_id", "left").fillna(
        0, ["records", "silver_rows", "unlabelled_rows"]
    )


def _with_header(deliveries_df: DataFrame) -> DataFrame:
    files_df = with_columns_no_pushdown(deliveries_df, {"header": _parse_header()})
    return files_df.withColumn(
        "missing_columns", array_except(lit(REQUIRED_HEADERS), "header")
    )


def _explode_records(validated_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per data record. Column positions are resolved once per file."""
    data_records = when(col("reason").isNull(), F.slice("records", 2, size("records")))
    files_df = validated_df.select(
        "file_id",
        "header",
        _required_column_positions().alias("positions"),
        array_except(
            sequence(lit(0), size("header") - 1), _required_column_positions()
        ).alias("extra_positions"),
        "is_large",
        data_records.alias("data_records"),
    )
    exploded_df = files_df.select(
        "*", posexplode_outer("data_records").alias("index", "record")
    )
    records_df = exploded_df.drop("data_records").dropna(subset="index")
    balanced_df = records_df.filter("NOT is_large").union(
        records_df.filter("is_large").repartition("file_id", "index")
    )
    return balanced_df.withColumn("fields", csv_text.fields(col("record")))


@cache
def _parse_header() -> Column:
    record = csv_text.extract_first_record(col("content"))
    return when(record != "", csv_text.fields(record)).otherwise(
        array().cast("array<string>")
    )


@cache
def _rejection_reason() -> Column:
    records = col("records")
    has_too_many_fields = exists(
        records, lambda record: csv_text.exceeds_field_limit(record, size("header"))
    )
    return (
        when(col("content").isNull(), "unreadable file")
        .when(size(records) == 0, "empty file")
        .when(size("missing_columns") > 0, "required columns are missing")
        .when(
            csv_text.ends_inside_quotes(element_at(records, -1)),
            "a quote is never closed",
        )
        .when(has_too_many_fields, "a record has more fields than the header")
    )


@cache
def _required_column_positions() -> Column:
    return array(
        *[(array_position("header", name) - 1).cast("int") for name in REQUIRED_HEADERS]
    )


@cache
def _required_values() -> dict[str, Column]:
    return {
        name: get("fields", get("positions", index))
        for index, name in enumerate(BRONZE_COLUMNS)
    }


@cache
def _extra_values() -> Column:
    def to_name_value_struct(position: Column) -> Column:
        value = null_if_missing_marker(get("fields", position))
        return struct(get("header", position).alias("name"), value.alias("value"))

    return transform("extra_positions", to_name_value_struct)
