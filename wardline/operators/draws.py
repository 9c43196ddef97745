"""Deterministic random keys that depend only on row content and a seed, not on row order or partitioning.

Unlike ``rand``, they are reproducible across clusters and task retries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from wardline.session import get_shuffle_partitions

RANDOM_KEY = "_draw"
SEED = 42

_COPIES_PER_CHUNK = 10_000
_MAX_KEYS_TO_SORT = 10_000
_BITS_PER_PASS = 10


def with_random_key(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a uniform 64-bit key hashed from the row's content and copy index, so duplicates get independent keys.

    Duplicates are counted and then re-expanded in chunks, which spreads heavily duplicated rows across tasks.
    """
    num_copies = col("_copies")
    chunk_start = col("_first")
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    single_chunk_df = counts_df.filter(num_copies <= _COPIES_PER_CHUNK).withColumn(
        "_first", lit(0)
    )
    multi_chunk_df = (
        counts_df.filter(num_copies > _COPIES_PER_CHUNK)
        .withColumn(
            "_first", explode(sequence(lit(0), num_copies - 1, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    copy_index = explode(
        sequence(chunk_start, least(chunk_start + _COPIES_PER_CHUNK, num_copies) - 1)
    )
    indexed_df = single_chunk_df.unionByName(multi_chunk_df).withColumn(
        "_copy", copy_index
    )
    # xxhash64 skips nulls, so without the null flags (null, 5) and (5, null) would get the same key.
    random_key = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns), "_copy")
    return indexed_df.select(*df.columns, random_key.alias(RANDOM_KEY))


def find_random_key_at_rank(keyed_df: DataFrame, row_count: int, rank: int) -> int:
    """Return the random key at a 1-based rank, using leading-bit histograms to prune candidates before sorting."""
    candidates_df = keyed_df.select(RANDOM_KEY)
    shift = 64
    while row_count > _MAX_KEYS_TO_SORT and shift > _BITS_PER_PASS:
        shift -= _BITS_PER_PASS
        leading_bits = shiftright(RANDOM_KEY, shift)
        for bucket, row_count in sorted(
            candidates_df.groupBy(leading_bits).count().collect()
        ):
            if rank <= row_count:
                candidates_df = candidates_df.filter(leading_bits == bucket)
                break
            rank -= row_count
    return candidates_df.orderBy(RANDOM_KEY).offset(rank - 1).first()[RANDOM_KEY]
