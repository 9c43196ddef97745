"""A plain Parquet table with one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from wardline.sources import paths
from wardline.sources.tables import read_or_empty, replace_table

_PARTITION_COLUMN = "part"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A single-writer table that upserts by rewriting only the partitions containing changed keys.

    ``partition`` derives a low-cardinality integer, such as a month, from the keys. Overwriting a partition is not
    atomic, so its new content is written to a journal first. After a failure at any point, the next writer
    completes the overwrite from the journal.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str]
    partition: Column

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first upsert."""
        return self._read(self.location).drop(_PARTITION_COLUMN)

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert the rows, replacing existing rows with the same key. Key matching is null-safe."""
        self.recover()
        cached_updates_df = updates_df.select(
            *self.schema.names,
            coalesce(self.partition, lit(0)).alias(_PARTITION_COLUMN)
        ).persist()
        try:
            affected_partitions = cached_updates_df.agg(
                collect_set(_PARTITION_COLUMN)
            ).first()[0]
            if not affected_partitions:
                return
            existing_df = self._read(self.location).filter(
                col(_PARTITION_COLUMN).isin(affected_partitions)
            )
            replace_table(
                self._merged(existing_df, cached_updates_df).hint(
                    "rebalance", _PARTITION_COLUMN
                ),
                self._journal,
            )
        finally:
            cached_updates_df.unpersist()
        paths.touch(self.spark, self._pending)
        self.recover()

    def recover(self) -> None:
        """Publish the journal's partitions if a writer completed the journal but not the overwrite."""
        if paths.exists(self.spark, self._pending):
            writer = (
                self._read(self._journal)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
            )
            writer.partitionBy(_PARTITION_COLUMN).parquet(self.location)
            paths.rename(
                self.spark, self._pending, paths.join(self._journal, "_PUBLISHED")
            )

    def _merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the updates plus the existing rows whose keys were not updated.

        For streaming, ``updates_df`` must be referenced once and come last in the union. A second reference would miss
        the cached micro-batch and rerun its stateful operators. Putting it first would inherit the stream's session,
        where adaptive query execution is disabled, so even a small batch would write one file per shuffle partition.
        """
        combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
            updates_df.withColumn("_is_new", lit(True))
        )
        flagged_df = combined_df.withColumn(
            "_has_new", F.max("_is_new").over(Window.partitionBy(*self.keys))
        )
        return flagged_df.filter("_is_new OR NOT _has_new").drop("_is_new", "_has_new")

    @property
    def _journal(self) -> str:
        return paths.join(self.location, "_journal", "partitions")

    @property
    def _pending(self) -> str:
        return paths.join(self._journal, "_PENDING")

    def _read(self, location: str) -> DataFrame:
        return read_or_empty(
            self.spark,
            location,
            StructType([*self.schema, StructField(_PARTITION_COLUMN, IntegerType())]),
        )
