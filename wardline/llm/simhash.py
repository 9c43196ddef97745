"""Near-duplicate document detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives": two fingerprints within the Hamming radius
collide under at least one mask, so no match is missed. Only distinct fingerprints are compared, and tasks emit
spanning forests instead of all matching pairs.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wardline.llm.arrays import iter_complete_groups
from wardline.llm.components import (
    TILE_KEYS,
    UnionFind,
    connected_components,
    with_tiles,
)
from wardline.llm.documents import (
    IDENTITY_COLUMNS,
    identity_keys,
    limit_text_batches,
    with_passthrough_columns,
    text_or_empty,
    with_results,
)
from wardline.operators.joins import lookup_join
from wardline.operators.staging import (
    checkpoint,
    checkpoint_and_measure,
    measure_materialised,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 512

_SEED = 42
_FINGERPRINT_BITS = 64
_WHITESPACE_PATTERN = re.compile(rb"\s")
_BYTES_AT_ONCE = 1 << 20
_SAMPLES_PER_BLOCK = 16


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in its cluster.

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``. Null, empty and
    blank texts have fingerprint 0 and are clustered normally. Duplicate rows each produce an output row. Rows with
    a null id are clustered too, and a cluster with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input produces empty output.
    ``block_rows`` limits how much of a skewed bucket one task processes and does not affect the result.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, block_rows)
    return clustered.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``cluster_by_simhash`` cluster, preserving all its columns.

    Null ids sort last, and ties between different texts with the same id are broken by hash. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    is_representative = (col("owner") == col("first.owner")) & (
        col("version") == col("first.version")
    )
    duplicate_keys = checkpoint_and_measure(
        _assign_components(docs, shingle_words, max_distance, BLOCK_ROWS)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(bool_or(is_representative).alias("stays"), count("*").alias("copies"))
        .filter(~col("stays") | (col("copies") > 1))
        .drop("copies")
    )
    keyed_docs = with_passthrough_columns(docs, *identity_keys())
    repeated_representatives = measure_materialised(duplicate_keys.rows.filter("stays"))
    deduplicated = lookup_join(keyed_docs, duplicate_keys, IDENTITY_COLUMNS, "anti")
    if repeated_representatives.count:
        deduplicated = deduplicated.unionByName(
            lookup_join(
                keyed_docs, repeated_representatives, IDENTITY_COLUMNS, "semi"
            ).dropDuplicates(IDENTITY_COLUMNS)
        )
    return with_results(deduplicated)


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text, setting each bit that is set in over half of its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def build_covering_masks(radius: int) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed 64-bit masks such that any ``radius`` bits are all clear in some mask.

    Bit positions and masks are both indexed by non-zero vectors over GF(2), and a mask sets the bits whose inner
    product with it is 1. Any ``radius`` vectors in ``radius + 1`` dimensions have a common orthogonal vector, which
    identifies the mask that clears those bits.
    """
    if not 0 <= radius <= 10:
        raise ValueError("The bit distance must be between 0 and 10")
    vectors = range(1, 2 ** (radius + 1))
    mask_bits = [
        [
            (vectors[bit * 37 % len(vectors)] & mask).bit_count() % 2
            for bit in range(_FINGERPRINT_BITS)
        ]
        for mask in vectors
    ]
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``fingerprint`` edges that give the same connected components as all pairs within ``max_distance``."""
    fingerprint = col("fingerprint")

    def assign_buckets(df: DataFrame) -> DataFrame:
        masks = array(
            *[lit(mask).cast("long") for mask in build_covering_masks(max_distance)]
        )
        exploded = df.select(fingerprint, explode(masks).alias("mask"))
        return exploded.select(
            fingerprint,
            xxhash64("mask", fingerprint.bitwiseAND(col("mask"))).alias("bucket"),
        )

    # The sample is only used to estimate the number of blocks per bucket. Every fingerprint is still compared.
    sample_interval = max(1, block_rows // _SAMPLES_PER_BLOCK)
    sampled = assign_buckets(
        distinct_fingerprints.filter(pmod(F.hash(fingerprint), sample_interval) == 0)
    )
    block_counts = sampled.groupBy("bucket").agg(
        ceil(count("*") * sample_interval / block_rows).alias("blocks")
    )
    bucketed = lookup_join(
        assign_buckets(distinct_fingerprints),
        block_counts.filter(col("blocks") > 1),
        ["bucket"],
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        with_tiles(bucketed, pmod(xxhash64(fingerprint), num_blocks), num_blocks)
        .select(xxhash64("bucket", *TILE_KEYS).alias("tile"), fingerprint)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_edges_in_tiles, max_distance=max_distance),
            "fingerprint long, other long",
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each row's keys and fingerprint, with the keys of its cluster's representative in ``first``.

    Only multi-row clusters are looked up. To avoid skew, the rows of a fingerprint or cluster are never gathered
    into a single task.
    """
    limit_text_batches(docs.sparkSession)
    fingerprinted = checkpoint(
        docs.select(
            *identity_keys(),
            "doc_id",
            simhash_fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    keys = struct(*IDENTITY_COLUMNS, "doc_id")
    distinct_fingerprints = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(keys).alias("first"), count("*").alias("size")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, block_rows)
    ).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members = checkpoint(with_roots)
    clusters = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    duplicate_clusters = clusters.filter(col("size") > 1).drop("size")
    representatives = lookup_join(
        members.select("root", "fingerprint"), duplicate_clusters, ["root"], "inner"
    ).drop("root")
    return lookup_join(fingerprinted, representatives, ["fingerprint"]).withColumn(
        "first", coalesce("first", keys)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk of text at a time, to avoid holding all the words of a long text in memory."""
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + _BYTES_AT_ONCE)
        end = boundary.end() if boundary else len(text)
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split()
        )
        start = end
        is_short = is_short and len(words) < shingle_words
        yield map(b" ".join, zip(*[words[offset:] for offset in range(shingle_words)]))
    if words and is_short:
        yield iter([b" ".join(words)])


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile and yield the edges of a spanning forest of the matches.

    Each pass compares rows a fixed offset apart, vectorised across all tiles in the batch.
    """
    for table, tile_ids in iter_complete_groups(batches, ["tile"]):
        fingerprints = table["fingerprint"].to_numpy()
        union_find = UnionFind(len(tile_ids))
        bits = fingerprints.view(np.uint64)
        rows = np.arange(len(tile_ids))
        remaining_in_tile = np.cumsum(np.bincount(tile_ids))[tile_ids] - rows - 1
        for offset in range(1, remaining_in_tile.max() + 1):
            rows = rows[remaining_in_tile[rows] >= offset]
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
            ]
            union_find.link(matches, matches + offset)
        is_non_root = fingerprints != fingerprints[union_find.roots]
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[is_non_root],
                "other": fingerprints[union_find.roots[is_non_root]],
            }
        )
