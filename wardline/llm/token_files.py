"""Read and write flat token files: contiguous token ids with a separator id after each document and no index.

Files are scanned in fixed-size blocks, so one large file parallelises as well as many small ones. Each block scan
finds only its own separators. A prefix scan over the block summaries then gives each block the number of preceding
documents and the offset where the last one ended, even if that was many blocks earlier.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from wardline.llm.documents import valid_utf8_text
from wardline.llm.tokenizer import Vocabulary, make_text_encoder
from wardline.operators.ordering import running_totals
from wardline.operators.staging import checkpoint
from wardline.session import get_shuffle_partitions
from wardline.sources import paths

ID_BYTES = 2
BLOCK_TOKENS = 1 << 21


def write_token_files(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    separator_id: int,
    id_bytes: int = ID_BYTES,
) -> None:
    """Write one token file per partition to a new directory, preserving row order. Null text is treated as empty.

    The separator must be an id that no text encodes to, such as a special token that the vocabulary treats as text.
    """
    encode = make_text_encoder(docs.sparkSession, vocabulary, id_bytes)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"ids": ids}) for _, ids in encode(batches))

    # Spark's text writer copies bytes verbatim, so using the separator id as lineSep makes it write token files.
    line_sep = separator_id.to_bytes(id_bytes, "little").decode("iso-8859-1")
    ids = (
        docs.select(valid_utf8_text())
        .mapInArrow(encode_batches, "ids binary")
        .select(col("ids").cast("string"))
    )
    ids.write.options(encoding="iso-8859-1", lineSep=line_sep).text(
        location, compression="none"
    )


def count_tokens(
    spark: SparkSession,
    location: str,
    separator_id: int,
    id_bytes: int = ID_BYTES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in the files of little-endian unsigned token ids at ``location``.

    Returns one row per document with ``file``, ``document`` (zero-based index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators delimit an empty document. Ids
    after a file's last separator form an unterminated document. Empty files and incomplete trailing ids are ignored.
    ``block_tokens`` limits memory use per task and does not affect the result.
    """
    find_boundaries = partial(
        _find_document_boundaries,
        separator_id=separator_id,
        id_type=np.dtype(f"<u{id_bytes}"),
        block_tokens=block_tokens,
    )
    blocks = _plan_blocks(spark, location, id_bytes, block_tokens)
    boundaries = checkpoint(
        blocks.mapInArrow(
            find_boundaries,
            "file string, first long, file_tokens long, ends array<long>",
        )
    )
    summaries = boundaries.select(
        "file", "first", size("ends").alias("documents"), array_max("ends").alias("end")
    )
    prefix_totals = running_totals(
        summaries, ["file"], ["first"], sums=["documents"], maxima=["end"]
    )
    joined = boundaries.join(
        prefix_totals.select("file", "first", "documents_before", "end_before"),
        ["file", "first"],
    )
    previous_ends = array_prepend("ends", coalesce("end_before", lit(-1)))
    spans = F.slice(
        arrays_zip(previous_ends.alias("previous"), "ends"), 1, size("ends")
    )
    documents = joined.select(
        "file",
        "file_tokens",
        "documents_before",
        posexplode(spans).alias("index", "span"),
    )
    start = col("span.previous") + 1
    end = col("span.ends")
    return documents.select(
        "file",
        (col("documents_before") + col("index")).alias("document"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < col("file_tokens")).alias("terminated"),
    )


def _plan_blocks(
    spark: SparkSession, location: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Split the files into blocks, each identified by its ``file`` and starting token offset.

    If Arrow can open the filesystem, tasks read their own byte ranges. Otherwise Spark loads each whole file into
    ``content``, which limits the file size to 2 GB.
    """
    paths.require(spark, location, "Token files")
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    num_tokens = expr(f"length div {id_bytes}")
    files = binary_files.filter(num_tokens > 0).select(
        col("path").alias("file"), num_tokens.alias("file_tokens"), "content"
    )
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    try:
        _resolve_filesystem(paths.qualify(spark, location))
    except (pa.ArrowException, OSError):
        return files.withColumn("firsts", block_starts)
    blocks = files.select("file", "file_tokens", explode(block_starts).alias("first"))
    return blocks.repartition(
        get_shuffle_partitions(spark), "file", "first"
    ).withColumn("firsts", array("first"))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )


def _open_token_file(row: dict) -> pa.NativeFile:
    if "content" in row:
        return pa.BufferReader(row["content"])
    filesystem, path = _resolve_filesystem(row["file"])
    return filesystem.open_input_file(path)


def _find_document_boundaries(
    batches: Iterator[pa.RecordBatch],
    separator_id: int,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the document end offsets in each block, skipping blocks in which no document ends."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open_token_file(row) as source:
            for block_start in row["firsts"]:
                num_tokens = min(block_tokens, row["file_tokens"] - block_start)
                ids = np.frombuffer(
                    source.read_at(
                        num_tokens * id_type.itemsize, block_start * id_type.itemsize
                    ),
                    id_type,
                    num_tokens,
                )
                ends = np.flatnonzero(ids == separator_id) + block_start
                if (
                    block_start + num_tokens == row["file_tokens"]
                    and ids[-1] != separator_id
                ):
                    ends = np.append(ends, row["file_tokens"])
                if len(ends):
                    summary = {
                        "file": row["file"],
                        "first": block_start,
                        "file_tokens": row["file_tokens"],
                        "ends": ends,
                    }
                    yield pa.RecordBatch.from_pylist([summary])
