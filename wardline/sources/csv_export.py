"""Encounter exports stored as CSV files with a common header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    lit,
    nullif,
    raise_error,
    size,
    when,
)

from wardline.functions import csv_text
from wardline.operators.reshape import with_columns_no_pushdown
from wardline.schemas import (
    BRONZE,
    FINGERPRINT_COLUMN,
    RAW_COLUMNS,
    REQUIRED_HEADERS,
    SILVER_COLUMNS,
    YEAR_COLUMN,
)
from wardline.sources import paths
from wardline.sources.csv_records import read_records
from wardline.sources.tables import read_table, require_columns

# Spark CSV writer options for exports: use standard quoting and preserve values exactly.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # This option cannot be disabled and would drop NUL characters, so set it to a Unicode non-character.
    "charToEscapeQuoteEscaping": "\uffff",
}

EXPORT_FORMATS = ("csv", "parquet")


def read_export(
    spark: SparkSession, location: str, export_format: str = "csv"
) -> DataFrame:
    """Read an export as string columns with bronze names, preserving any extra columns.

    The location holds one or more ``csv`` files, or a ``parquet`` table that already has the bronze columns.
    Repeated header rows are dropped. Records with too few fields are padded with nulls. A record with too many
    fails the job, since its values may have shifted into the wrong columns.
    """
    if export_format == "parquet":
        return read_table(spark, location, BRONZE, "Encounter export")
    paths.require(spark, location, "Encounter export")
    header, records_df = read_records(spark, location)
    require_columns(header, REQUIRED_HEADERS, "Encounter export")

    fields = col("fields")
    columns = {
        name: nullif(get(fields, index), lit(""))
        for index, name in enumerate(_to_bronze_names(header))
    }
    error_message = format_string(
        "A record dated %s has more fields than the header",
        columns["patient_admission_date"],
    )
    is_data_row = when(
        size(fields) > len(header), raise_error(error_message)
    ).otherwise(fields != lit(header))
    parsed_df = with_columns_no_pushdown(
        records_df, {"fields": csv_text.fields(col("record"))}
    )
    return parsed_df.filter(is_data_row).select(
        *[column.alias(name) for name, column in columns.items()]
    )


def _to_bronze_names(header: Sequence[str]) -> list[str]:
    """Map required headers to bronze names, and prefix extra columns whose names collide (case-insensitively)."""
    header_to_bronze = {column.header: column.bronze for column in RAW_COLUMNS}
    reserved_names = {
        *header_to_bronze.values(),
        *(column.silver for column in RAW_COLUMNS),
        *SILVER_COLUMNS,
        FINGERPRINT_COLUMN,
        YEAR_COLUMN,
        "",
    }
    bronze_names = []
    for name in header:
        if name in header_to_bronze:
            bronze_names.append(header_to_bronze.pop(name))
            continue
        while name.lower() in reserved_names:
            name = f"extra_{name}"
        reserved_names.add(name.lower())
        bronze_names.append(name)
    return bronze_names
