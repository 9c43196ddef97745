"""Helpers for checkpointing intermediate results to shared storage and measuring their size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from wardline.sources.scratch import create_scratch_folder, get_shared_folder
from wardline.sources.tables import replace_table

# Size of one value in a broadcast table, excluding string contents.
BYTES_PER_VALUE = 16
_BYTES_PER_ELEMENT = 8


@dataclass(frozen=True)
class Measured:
    """A materialised DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    size_bytes: int

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> "Measured":
        """Apply a filter or projection, keeping the existing count and size as upper bounds."""
        return replace(self, rows=transform(self.rows))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # AQE leaves small results in one partition. Declaring that with coalesce(1) avoids downstream shuffles.
    return (
        checkpointed_df.coalesce(1)
        if partition_count(checkpointed_df) == 1
        else checkpointed_df
    )


def checkpoint_to_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise the DataFrame as Parquet. Slower to write than ``checkpoint``, but allows column pruning on read."""
    return replace_table(
        rows, create_scratch_folder(rows.sparkSession, "table"), partition_by
    )


def checkpoint_and_measure(rows: DataFrame) -> Measured:
    """Checkpoint and measure a DataFrame. Columns must be scalars, or arrays or structs of numbers."""
    return measure_materialised(checkpoint(rows))


def measure_materialised(df: DataFrame) -> Measured:
    """Count the rows and estimate the size of a DataFrame that is materialised, or cheap to derive from one that is."""
    row_bytes = lit(BYTES_PER_VALUE * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += (
                coalesce(array_size(field.name), lit(0)).cast("long")
                * _BYTES_PER_ELEMENT
            )
        elif isinstance(field.dataType, StructType):
            row_bytes += len(field.dataType) * _BYTES_PER_ELEMENT
    count, size_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return Measured(df, count, size_bytes or 0)


def ensure_parallelism(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores, for data that is much more expensive to process than its size suggests.

    The shuffle is skipped if ``rows``, or the materialised ``source`` it derives from, has at least one partition
    per core. Streaming DataFrames are always repartitioned because micro-batch sizes are not known in advance.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        rows.isStreaming
        or partition_count(rows if source is None else source) < num_cores
    )
    return rows.repartition(num_cores) if needs_repartition else rows


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a stored or checkpointed DataFrame."""
    return df.rdd.getNumPartitions()
