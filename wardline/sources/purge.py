"""Crash-safe row deletion: an interrupted purge never loses the retained rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from wardline.errors import OutputError
from wardline.schemas import YEAR_COLUMN
from wardline.sources import outputs, paths
from wardline.sources.tables import replace_table

# Marker file names that record whether the staged rows have been applied to the table.
_PENDING, _APPLIED = "_PENDING", "_APPLIED"


@dataclass(frozen=True)
class StagedPurge:
    """A purge that stages the retained rows next to the table, then overwrites the affected year partitions.

    Deleted rows are never copied, and unaffected partitions are not rewritten. Readers must wait until it completes.
    """

    spark: SparkSession
    location: str

    @property
    def is_pending(self) -> bool:
        """Whether a staged purge is incomplete, in which case some retained rows may exist only in staging."""
        return paths.exists(self.spark, self._staged(_PENDING))

    def stage(
        self, table_df: DataFrame, delete_flag_column: str, *extra_aggregates: Column
    ) -> None:
        """Stage the retained rows and row counts. ``table_df`` is the full table, flagged by ``delete_flag_column``."""
        outputs.require_appendable(self.spark, self.location)
        outputs.require_replaceable(self.spark, self.location)
        if paths.exists(self.spark, paths.join(self.location, "*=*")) != (
            YEAR_COLUMN in table_df.columns
        ):
            raise OutputError(
                f"{self.location} must be partitioned by {YEAR_COLUMN} or not at all"
            )
        partition_columns = [YEAR_COLUMN] if YEAR_COLUMN in table_df.columns else []
        count_aggregates = count_if(delete_flag_column).alias("deleted_rows"), count_if(
            ~col(delete_flag_column)
        ).alias("kept_rows")
        counts_df = replace_table(
            table_df.groupBy(*partition_columns).agg(
                *extra_aggregates, *count_aggregates
            ),
            self._staged("counts"),
        )
        retained_df = table_df.filter(~col(delete_flag_column)).drop(delete_flag_column)
        affected_partitions = counts_df.filter("deleted_rows > 0").collect()
        is_affected = (
            col(YEAR_COLUMN).isin(
                [partition[YEAR_COLUMN] for partition in affected_partitions]
            )
            if partition_columns
            else lit(bool(affected_partitions))
        )
        replace_table(retained_df.limit(0), self._staged("columns"))
        replace_table(
            retained_df.filter(is_affected), self._staged("rows"), partition_columns
        )
        if paths.exists(self.spark, self._staged(_APPLIED)):
            paths.rename(self.spark, self._staged(_APPLIED), self._staged(_PENDING))
        else:
            paths.touch(self.spark, self._staged(_PENDING))

    def apply(self) -> DataFrame:
        """Write the staged rows to the table and return the extra aggregates and counts per year. Idempotent."""
        counts_df = self.spark.read.parquet(self._staged("counts"))
        retained_df = self.spark.read.schema(self._schema()).parquet(
            self._staged("rows")
        )
        for partition in counts_df.filter("deleted_rows > 0").collect():
            if YEAR_COLUMN in partition:
                partition_df = retained_df.filter(
                    col(YEAR_COLUMN) == partition[YEAR_COLUMN]
                ).drop(YEAR_COLUMN)
                replace_table(
                    partition_df,
                    paths.join(
                        self.location, f"{YEAR_COLUMN}={partition[YEAR_COLUMN]}"
                    ),
                )
            else:
                replace_table(retained_df, self.location)
        return counts_df

    def complete(self) -> None:
        """Mark the purge as applied and clear the staged rows."""
        paths.rename(self.spark, self._staged(_PENDING), self._staged(_APPLIED))
        replace_table(
            self.spark.read.parquet(self._staged("columns")), self._staged("rows")
        )

    def _schema(self) -> StructType:
        return self.spark.read.parquet(self._staged("columns")).schema

    def _staged(self, name: str) -> str:
        return paths.join(self.location.rstrip("/") + "_purge", name)
