"""Definitions of the corpus input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from wardline.sources.tables import InputTable, read_table


class NumericTable(InputTable):
    """A table whose numeric columns may be stored in any width, such as single- or double-precision embeddings."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns, preserving their stored types."""
        return read_table(
            spark, self.path(data_dir), self.schema, f"Table {self.name}"
        ).select(*self.schema.names)


DOCUMENTS = InputTable(
    "documents",
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("source", StringType())
    .add("n_chars", LongType()),
)
EMBEDDINGS = NumericTable(
    "embeddings",
    StructType().add("vec_id", LongType()).add("embedding", ArrayType(FloatType())),
)
LABELS = NumericTable(
    "labels",
    StructType()
    .add("doc_id", LongType())
    .add("quality", IntegerType())
    .add("toxic", IntegerType()),
)
