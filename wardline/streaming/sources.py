"""Streaming sources that read Parquet directories and replay existing tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.session import get_max_files_per_batch
from wardline.sources import paths
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import InputTable

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream as they land in a directory."""
    paths.require(spark, location, "Stream source")
    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch or get_max_files_per_batch(spark)
    )
    return reader.schema(schema).parquet(location)


def replay(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an entire table as a stream of micro-batches to backfill a streaming job.

    A file cannot be split across micro-batches, so a table with too few files is first copied into smaller files.
    """
    df = table.read(spark, data_dir)
    location = table.path(data_dir)
    if len(df.inputFiles()) < num_batches:
        location = paths.join(create_scratch_folder(spark, "replay"), table.name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(location)
        df = spark.read.schema(table.schema).parquet(location)
    return read_stream(
        spark, location, table.schema, math.ceil(len(df.inputFiles()) / num_batches)
    )
