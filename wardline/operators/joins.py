"""Joins that broadcast based on measured size and handle skew when a table is too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wardline.operators.staging import BYTES_PER_VALUE, Measured, checkpoint_and_measure
from wardline.session import get_broadcast_threshold_bytes, get_shuffle_partitions

_MAX_HOT_KEYS = 1000
_WORD_BITS = 64
# These load factors give Bloom filter false positive rates of about 0.5% and 40%, respectively.
_FEWEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
_MAX_BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame | Measured, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup table with one row per join key.

    A lookup within the broadcast threshold is broadcast to avoid shuffling the large table; a larger one uses a salted
    join. Except in a left join, a Bloom filter within that threshold first keeps most unmatched rows out of the shuffle.
    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    measured = (
        lookup if isinstance(lookup, Measured) else checkpoint_and_measure(lookup)
    )
    if measured.size_bytes <= get_broadcast_threshold_bytes(df.sparkSession):
        return df.join(broadcast(measured.rows), list(on), how)
    num_words = 0 if how == "left" else _bloom_filter_word_count(df, measured, on)
    if not num_words:
        return _salted_join(df, measured.rows, on, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, measured, on, num_words)
    joined_df = _salted_join(candidates_df, measured.rows, on, how)
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key_col: str, key_bytes: int
) -> DataFrame:
    """Return the incoming rows whose key is not in the existing table. The key must be unique on each side.

    ``key_bytes`` is the total size of the incoming keys. If they fit the broadcast threshold, they are broadcast to
    a semi join, and the matches, which cannot outnumber them, to the anti join. This avoids shuffling the existing table.
    """
    existing_keys_df = existing_df.select(key_col)
    if key_bytes <= get_broadcast_threshold_bytes(incoming_df.sparkSession):
        existing_keys_df = broadcast(
            existing_keys_df.join(
                broadcast(incoming_df.select(key_col)), key_col, "semi"
            )
        )
    return incoming_df.join(existing_keys_df, key_col, "anti").to(incoming_df.schema)


def _bloom_filter_word_count(df: DataFrame, lookup: Measured, on: Sequence[str]) -> int:
    """Return the Bloom filter size in words, or 0 if it would be saturated or key types differ (and so hash differently)."""
    max_words = get_broadcast_threshold_bytes(df.sparkSession) // (2 * BYTES_PER_VALUE)
    if (
        lookup.count > max_words * _MOST_KEYS_PER_WORD
        or df.select(*on).dtypes != lookup.rows.select(*on).dtypes
    ):
        return 0
    return min(max_words, lookup.count // _FEWEST_KEYS_PER_WORD + 1)


def _split_by_bloom_filter(
    df: DataFrame, lookup: Measured, on: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a blocked Bloom filter with one-word blocks."""
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, num_words)
    bits_per_key = max(
        1, min(_MAX_BITS_PER_KEY, _WORD_BITS * num_words * 2 // (3 * lookup.count))
    )
    bit_positions = [
        pmod(F.hash(key_hash, lit(hash_index)), _WORD_BITS)
        for hash_index in range(bits_per_key)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, position) for position in bit_positions],
    )
    bloom_df = lookup.rows.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating the lookup rows for those keys only.

    A fixed-size frequent-items sketch finds every key that accounts for more than 0.1% of the rows.
    """
    key_hash = xxhash64(*[col(key).cast("string") for key in on])
    (hot_key_hashes,) = (
        df.select(key_hash.alias("digest"))
        .freqItems(["digest"], 1 / _MAX_HOT_KEYS)
        .first()
    )
    num_salts = when(
        key_hash.isin(hot_key_hashes),
        min(get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS),
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
