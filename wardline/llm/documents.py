"""Shared helpers for the text operators: passthrough columns, row identity keys and label joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from wardline.operators.joins import lookup_join

IDENTITY_COLUMNS = ["owner", "version"]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PASSTHROUGH_PREFIX = "aside_"
_MAX_ID = 2**63 - 1


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 3 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. Batches of full documents are large, and the executor and its Python worker
    each hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(3 << 20))


def with_passthrough_columns(
    docs: DataFrame, *working_columns: Column | str
) -> DataFrame:
    """Select the working columns, followed by all input columns under encoded names to avoid name collisions."""
    combined_df = docs.select(*working_columns, "*")
    encoded_names = [
        f"{_PASSTHROUGH_PREFIX}{index}_{name.encode().hex()}"
        for index, name in enumerate(docs.columns)
    ]
    return combined_df.toDF(
        *combined_df.columns[: len(working_columns)], *encoded_names
    )


def with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns encoded by ``with_passthrough_columns`` and add ``results``, replacing same-named columns."""
    columns = []
    for encoded_name in (
        column for column in rows.columns if column.startswith(_PASSTHROUGH_PREFIX)
    ):
        name = bytes.fromhex(encoded_name.rpartition("_")[2]).decode()
        result = results.pop(name.lower(), None)
        columns.append(
            col(encoded_name).alias(name)
            if result is None
            else result.alias(name.lower())
        )
    return rows.select(
        *columns, *[column.alias(name) for name, column in results.items()]
    )


def with_prediction(rows: DataFrame, probability: Column) -> DataFrame:
    """Call ``with_results`` with the probability as ``score``, and ``predicted`` as 1 when it is at least 0.5."""
    score = col("score")
    return with_results(
        rows.withColumn("score", probability),
        score=score,
        predicted=(score >= 0.5).cast("int"),
    )


def identity_keys() -> list[Column]:
    """Return non-null key columns that identify a row by its id and text. They sort by id, with null ids last."""
    id_key = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return [id_key.alias("owner"), xxhash64("doc_id", "text").alias("version")]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def join_labels(docs: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labelled 0 or 1 in ``label_column``.

    Conflicting labels resolve to 1.
    """
    deduplicated_labels = (
        labels.filter(col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_column).cast("int").alias("label"))
    )
    return lookup_join(
        docs.select("doc_id", text_or_empty()), deduplicated_labels, ["doc_id"], "inner"
    )
