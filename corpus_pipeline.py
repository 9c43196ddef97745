"""Five-stage pipeline from raw documents to packed training sequences, checkpointed after each stage.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return only
the columns of the documents table. Handling of nulls, empty texts, ties and duplicate rows is documented on the
operator that each stage calls. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wardline.llm import line_dedup, mixing, packing, queries, simhash
from wardline.llm.tables import DOCUMENTS
from wardline.operators.staging import checkpoint_to_parquet, ensure_parallelism
from wardline.session import build_session

_COLUMNS = DOCUMENTS.schema.fieldNames()


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a rule ensemble trained on the labelled documents in ``sf_dir``."""
    return queries.fit_quality_model(spark, sf_dir).accepted(
        _repartition_documents(docs)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that lose all their lines, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_repeated_lines(_repartition_documents(docs))
    filtered_df = deduped_df.filter(
        (col("lines_kept") > 0) | (col("lines_removed") == 0)
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        _COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(_repartition_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with square-root source weights. Replicas keep the original document id."""
    return mixing.mix_sources(
        docs.select(_COLUMNS), mixing.temperature_weights()
    ).select(_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each replica's chunks with token ids and positions."""
    packed_df = packing.pack_documents(
        _repartition_documents(docs),
        queries.load_packing_vocabulary(),
        queries.END_OF_DOCUMENT_ID,
    )
    return queries.with_checksums(packed_df)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet on shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _repartition_documents(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(docs.select(_COLUMNS))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new location for the table of pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
