"""Standard input table definitions, and helpers to read and write Parquet tables at any location."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline import schemas
from wardline.errors import MissingColumnsError, MissingInputError
from wardline.sources import outputs, paths


class InputTable(NamedTuple):
    """A table stored in the data directory as ``<name>.parquet``, either a single file or a directory of files."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return paths.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        paths.require(spark, self.path(data_dir), f"Table {self.name}")
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


RAW = InputTable("encounters_raw", schemas.BRONZE)
FEED = InputTable("encounter_feed", schemas.FEED)
DELIVERIES = InputTable("encounter_files", schemas.DELIVERIES)
HISTORY = InputTable("encounter_history", schemas.SILVER)
REQUESTS = InputTable("admission_requests", schemas.REQUESTS)
CALLS = InputTable("request_bodies", schemas.CALLS)
SCORED_CASES = InputTable("scored_cases", schemas.SCORED_CASES)


def require_columns(
    columns: Sequence[str], required: Iterable[str], description: str
) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns. Extra columns are allowed."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(description, missing)


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    description: str,
    **options: bool,
) -> DataFrame:
    """Read a table and check that it has every column in ``schema``. Extra columns are kept."""
    paths.require(spark, location, description)
    try:
        df = spark.read.parquet(location, **options)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # An empty partitioned table has no data files; only the _SUCCESS marker distinguishes it from a failed write.
        if not paths.exists(spark, paths.join(location, "_SUCCESS")):
            raise MissingInputError(
                f"{description} at {location} holds no data files"
            ) from error
        return spark.read.schema(schema).parquet(location)
    require_columns(df.columns, schema.fieldNames(), description)
    return df


def read_or_empty(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    existing_paths = [location] if paths.exists(spark, location) else []
    return spark.read.schema(schema).parquet(*existing_paths)


def replace_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table with ``df`` and read it back."""
    outputs.require_replaceable(df.sparkSession, location)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
