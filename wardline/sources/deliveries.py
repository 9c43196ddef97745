"""Batch and streaming readers that load delivered CSV files as one row per file."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_validate_utf8,
    url_decode,
    xxhash64,
)

from wardline.schemas import DELIVERIES
from wardline.session import get_max_files_per_batch
from wardline.sources import paths
from wardline.sources.tables import read_table

DELIVERY_FORMATS = ("csv", "parquet")

_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "pathGlobFilter": "*.[cC][sS][vV]",
    "recursiveFileLookup": True,
}


def read_deliveries(
    spark: SparkSession, location: str, delivery_format: str = "csv"
) -> DataFrame:
    """Read a folder's ``csv`` files recursively, or a ``parquet`` table that already has one row per file."""
    if delivery_format == "parquet":
        return read_table(spark, location, DELIVERIES, "Delivery table")
    paths.require(spark, location, "Delivery folder")
    return _as_deliveries(spark.read.load(location, **_BINARY_FILE_OPTIONS)).union(
        list_empty_deliveries(spark, location)
    )


def stream_deliveries(
    spark: SparkSession, location: str, delivery_format: str = "csv"
) -> DataFrame:
    """Stream files as they arrive. Unlike ``read_deliveries``, this omits empty files; see ``list_empty_deliveries``."""
    paths.require(spark, location, "Delivery folder")
    reader = spark.readStream.option(
        "maxFilesPerTrigger", get_max_files_per_batch(spark)
    )
    if delivery_format == "parquet":
        return reader.schema(DELIVERIES).parquet(location)
    return _as_deliveries(reader.load(location, **_BINARY_FILE_OPTIONS))


def list_empty_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Return the folder's zero-byte CSV files, which Spark lists but produces no rows for. No file is opened."""
    files_df = spark.read.load(location, **_BINARY_FILE_OPTIONS)
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    decoded_path = url_decode(
        replace(regexp_replace("uri", ":///", ":/"), lit("+"), lit("%2B"))
    )
    empty_files_df = listing_df.select(decoded_path.alias("path")).join(
        files_df.select("path"), "path", "anti"
    )
    return _as_deliveries(
        empty_files_df.withColumns({"modificationTime": lit(None), "content": lit("")})
    )


def _as_deliveries(files_df: DataFrame) -> DataFrame:
    """Convert files to deliveries keyed by path and modification time. Content that is not valid UTF-8 becomes null."""
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )
