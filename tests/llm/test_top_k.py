"""Tests for top-k vector search against a brute-force reference that sorts all scores."""

import math

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from wardline.llm import queries
from wardline.llm.top_k import SortedLists, find_top_candidates, quantise_vectors, top_k


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def reference_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 40, 2**20, 2**29])
def test_matches_reference_with_ties_duplicates_and_large_values_across_blocks(
    spark, largest
):
    matrix = np.random.default_rng(1).integers(-largest, largest + 1, (300, 7))
    matrix[100:200], matrix[200] = matrix[5], 0
    rows = list(enumerate(matrix.tolist()))
    result_df = top_k(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows),
        6,
        block_values=500,
    )
    assert_same_rows(result_df, reference_top_k(rows[::4], rows, 6))


def test_score_error_bounds_hold_at_every_scan_depth():
    candidates, query = np.split(
        np.random.default_rng(2).integers(-30, 30, (201, 9)), [200]
    )
    for estimates, error_bounds in SortedLists(candidates):
        assert (
            abs(query @ (candidates - estimates).T) <= abs(query) @ error_bounds.T
        ).all()
    assert not error_bounds.any()


def test_scan_stops_early_when_top_candidates_dominate():
    candidates = np.random.default_rng(3).integers(-2, 3, (100, 4))
    candidates[[7, 50]] = [[40, -40, 0, 1], [30, -50, 1, 0]]
    sorted_lists = SortedLists(candidates)
    assert find_top_candidates(np.array([[1, -1, 1, 1]]), sorted_lists, 2).tolist() == [
        [7, 50]
    ]
    assert sorted_lists.depth == 50


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
        (1, None),
    ]
    rows = [
        (1, [0.51, -0.01]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 1.0, 9.0]),
        (4, [2.0, 2.0]),
        *invalid_rows,
    ]
    vectors_df = with_conflicting_columns(
        quantise_vectors(make_vectors_df(spark, rows, "float"), 4)
    )
    valid_rows = [(1, [2, -1]), (2, [4]), (3, []), (4, [0, 4, 36])]
    assert_same_rows(
        top_k(vectors_df, vectors_df, 20), reference_top_k(valid_rows, valid_rows, 20)
    )


def test_clamps_scores_that_overflow_int64(spark):
    vectors_df = quantise_vectors(
        make_vectors_df(spark, [(1, [3e38]), (2, [-3e38])], "float"), 64
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, 1), [(1, 1, 2, 1 - 2**63), (2, 1, 1, 1 - 2**63)]
    )


def test_no_candidate_pairs_returns_empty_result(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert all(
        top_k(*dfs, 3).isEmpty()
        for dfs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
            (empty_df, empty_df),
        ]
    )


def test_full_table_matches_reference_sql(spark, large_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, large_data),
        queries.NEAREST_VECTORS_SQL,
        large_data,
    )
