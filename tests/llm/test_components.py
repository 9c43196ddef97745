"""Tests for connected components, both within a single task and distributed."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, collect_list, lit

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import find_components
from wardline.llm.arrays import iter_complete_groups
from wardline.llm.components import (
    TILE_KEYS,
    UnionFind,
    connected_components,
    with_tiles,
)


def test_handles_chains_hubs_self_loops_and_duplicate_edges(spark, any_size):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled, shuffled[1:]),
        (7, 7),
        (999, 999),
        (1, 0),
        (-5, 2**62),
    ]
    edges += [(400, spoke) for spoke in range(300, 500)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    components = find_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_empty_edges_return_empty_result(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_union_find_root_is_smallest_node_in_component():
    edges = np.random.default_rng(2).integers(300, size=(250, 2))
    union_find = UnionFind(300)
    for batch in np.split(edges, 5):
        union_find.link(*batch.T)
    assert union_find.roots.tolist() == [
        min(component)
        for component in find_components(range(300), edges.tolist()).values()
    ]


def test_tiles_have_bounded_size_and_cover_all_pairs(spark):
    tiled_df = with_tiles(spark.range(50), col("id") % 5, lit(5))
    tiles = [
        sorted(members)
        for *_, members in collect_tuples(
            tiled_df.groupBy(TILE_KEYS).agg(collect_list("id"))
        )
    ]
    assert max(map(len, tiles)) == 20
    assert {pair for members in tiles for pair in combinations(members, 2)} == set(
        combinations(range(50), 2)
    )


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4], [4])
    ]
    actual = [
        (table["key"].to_pylist(), group_ids.tolist())
        for table, group_ids in iter_complete_groups(batches, ["key"])
    ]
    assert actual == [
        ([1, 1, 1, 1, 2], [0, 0, 0, 0, 1]),
        ([3, 3], [0, 0]),
        ([4, 4], [0, 0]),
    ]
