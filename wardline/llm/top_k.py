"""Exact top-k search by integer inner product, with the no-random-access algorithm of Fagin, Lotem and Naor.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms one group of bounded size.
Within a group, every dimension has a list of the candidates sorted by descending magnitude, an order that works for
both positive and negative query components. The lists are scanned from the top. An unread value is no larger in
magnitude than the next entry in its list, which gives a lower and an upper bound on each score. A query terminates
early once no other candidate can enter its top ``k``, and exact scores are computed only for those ``k``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from wardline.llm.vectors import as_matrix, is_finite, deduplicate_vectors
from wardline.operators.staging import checkpoint
from wardline.session import get_shuffle_partitions

BLOCK_VALUES = 1 << 19

_QUERY_BATCH_SIZE = 64
_SCAN_FRACTIONS = (1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)
_MAX_SCORE = 2**63 - 1


class ScanState(NamedTuple):
    """Snapshot of each candidate's known values and bounds at one scan depth."""

    seen: np.ndarray
    """The values read so far, with zero for unread values."""
    doubt: np.ndarray
    """An upper bound on the magnitude of each unread value, with zero for values already read."""


def quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the finite vectors, quantising each component to ``floor(scale * x)``."""
    quantised = transform(
        "embedding", lambda value: floor(value.cast("double") * scale)
    )
    return vectors.filter(is_finite(col("embedding"))).select(
        "vec_id", quantised.alias("embedding")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs need a ``vec_id`` and an integer ``embedding``; other columns are ignored. A query never matches its
    own id, and ties go to the smaller id. Null ids, null vectors and vectors containing nulls are dropped, and
    duplicate ids keep their smallest vector. Shorter vectors are zero-padded. Scores are clipped to the 64-bit
    range. If either input is empty, so is the result.
    ``block_values`` is the number of components in a block and has no effect on the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries, query_count, query_length = _materialise_vectors(queries)
    candidates, candidate_count, candidate_length = _materialise_vectors(candidates)
    dimensions = max(query_length, candidate_length, 1)
    rows_per_block = max(block_values // dimensions, 4 * k)
    candidate_blocks = max(1, math.ceil(candidate_count / rows_per_block))
    min_query_blocks = 2 * spark.sparkContext.defaultParallelism // candidate_blocks
    query_blocks = max(1, math.ceil(query_count / rows_per_block), min_query_blocks)
    block_pairs = _assign_blocks(
        queries,
        True,
        _hash_block_id(query_blocks),
        _explode_block_ids(candidate_blocks),
    ).unionByName(
        _assign_blocks(
            candidates,
            False,
            _explode_block_ids(query_blocks),
            _hash_block_id(candidate_blocks),
        )
    )
    num_partitions = min(query_blocks * candidate_blocks, get_shuffle_partitions(spark))
    partition_id = (
        col("query_block").cast("long") * candidate_blocks + col("candidate_block")
    ) % num_partitions
    matches = (
        block_pairs.withColumn("task", partition_id.cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "query_block", "candidate_block")
        .applyInArrow(
            lambda group: _search_block_pair(group, k, dimensions),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """One list per dimension, sorted by descending magnitude. The lists are scanned lazily and in lockstep."""

    def __init__(self, candidates: np.ndarray):
        self.length, self.depth = len(candidates), 0
        self._rows = np.argsort(-np.abs(candidates), axis=0)
        self._values = np.take_along_axis(candidates, self._rows, axis=0)
        self._seen = np.zeros_like(candidates)
        self._is_unread = np.ones(candidates.shape, bool)
        self._readings: list[ScanState] = []

    def __iter__(self) -> Iterator[ScanState]:
        """Yield scan states at increasing depths. The last one covers every value."""
        for step, fraction in enumerate(_SCAN_FRACTIONS):
            if step == len(self._readings):
                self._readings.append(self._read_on(math.ceil(self.length * fraction)))
            yield self._readings[step]

    def _read_on(self, depth: int) -> ScanState:
        indices = self._rows[self.depth : depth], np.arange(self._rows.shape[1])
        self._seen[indices], self._is_unread[indices] = (
            self._values[self.depth : depth],
            False,
        )
        self.depth = depth
        return ScanState(
            self._seen.copy(),
            self._is_unread * np.abs(self._values[min(depth, self.length - 1)]),
        )


def find_top_candidates(
    queries: np.ndarray, sorted_lists: SortedLists, k: int
) -> np.ndarray:
    """Return each query's top ``k`` candidate indices, stopping once the bounds settle them. Lower indices win ties."""
    top_indices = np.empty((len(queries), k), np.int64)
    pending = np.arange(len(queries))
    active_candidates = np.arange(sorted_lists.length)
    for seen, unread_bounds in sorted_lists:
        partial_scores = queries[pending] @ seen[active_candidates].T
        margin = np.abs(queries[pending]) @ unread_bounds[active_candidates].T
        lower = partial_scores - margin
        upper = partial_scores + margin
        threshold = np.partition(lower, -k, axis=1)[:, [-k]]
        can_qualify = upper >= threshold
        is_done = (can_qualify.sum(axis=1) == k) | ~(margin != 0).any(axis=1)
        above = lower[is_done] > threshold[is_done]
        tied = lower[is_done] == threshold[is_done]
        selected = above | (
            tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
        )
        top_indices[pending[is_done]] = active_candidates[
            np.nonzero(selected)[1].reshape(-1, k)
        ]
        if is_done.all():
            break
        pending = pending[~is_done]
        active_candidates = active_candidates[can_qualify[~is_done].any(axis=0)]
    return top_indices


def _materialise_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Checkpoint the valid, deduplicated vectors and return them with their count and maximum length."""
    valid = checkpoint(
        deduplicate_vectors(vectors, is_finite(col("embedding"))).filter(
            col("embedding").isNotNull()
        )
    )
    count, max_length = valid.agg(F.count("*"), F.max(array_size("embedding"))).first()
    return valid, count, max_length or 0


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id"), num_blocks)


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _assign_blocks(
    vectors: DataFrame, is_query: bool, query_block: Column, candidate_block: Column
) -> DataFrame:
    block_columns = [
        query_block.alias("query_block"),
        candidate_block.alias("candidate_block"),
    ]
    return vectors.select(
        "vec_id", "embedding", lit(is_query).alias("is_query"), *block_columns
    )


def _search_block_pair(block_pair: pa.Table, k: int, dimensions: int) -> pa.Table:
    block_pair = block_pair.sort_by("vec_id")
    ids = block_pair["vec_id"].to_numpy()
    is_query = block_pair["is_query"].to_numpy()
    matrix = _cast_to_exact_dtype(as_matrix(block_pair["embedding"], dimensions))
    queries = matrix[is_query]
    candidates = matrix[~is_query]
    # Fetch one extra candidate, since the query itself may be among the top results.
    num_results = min(k + 1, len(candidates))
    top_indices, scores = np.zeros((2, len(queries), num_results), np.int64)
    if top_indices.size:
        sorted_lists = SortedLists(candidates)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            top_indices[batch] = find_top_candidates(
                queries[batch], sorted_lists, num_results
            )
            exact_scores = (queries[batch, None] * candidates[top_indices[batch]]).sum(
                axis=2
            )
            scores[batch] = exact_scores.clip(-_MAX_SCORE, _MAX_SCORE)
    query_ids = np.repeat(ids[is_query], num_results)
    match_ids = ids[~is_query][top_indices].ravel()
    matches = pa.table(
        {"query_id": query_ids, "vec_id": match_ids, "score": scores.ravel()}
    )
    return matches.filter(query_ids != match_ids)


def _cast_to_exact_dtype(matrix: np.ndarray) -> np.ndarray:
    """Cast an integer matrix to the fastest dtype that represents all its inner products exactly."""
    score_bound = np.square(np.abs(matrix.astype(np.float64)).max(axis=0)).sum()
    return matrix.astype(
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else object
    )
