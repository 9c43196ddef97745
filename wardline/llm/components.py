"""Cluster duplicates from hash bucket collisions using bounded-size tiles, union-find and connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from wardline.operators.joins import lookup_join
from wardline.operators.staging import checkpoint, checkpoint_and_measure

TILE_KEYS = ["low_block", "high_block"]


def with_tiles(
    members_df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each bucket member to the tiles that pair its ``block`` with each block in ``[0, partner_blocks)``.

    A tile contains at most two blocks, so a bucket of any size can be compared across many tasks in bounded memory.
    """
    replicated_df = members_df.withColumn("block", block).withColumn(
        "other", explode(sequence(lit(0), partner_blocks - 1))
    )
    return replicated_df.withColumns(
        dict(zip(TILE_KEYS, [least("block", "other"), greatest("block", "other")]))
    ).drop("other")


class UnionFind:
    """Union-find over a task's rows. Preserves connectivity with a single edge from each row to its root."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``pairs_df`` is a two-column edge list. In each iteration, a node's parent is its smallest neighbour with a lower
    id. The edge to the parent is redirected to the grandparent and every other edge to the parents of its endpoints,
    until only stars remain (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components"). The
    edge count never grows, and a chain converges in O(log n) iterations. To limit skew, a high-degree node's edges
    are partially aggregated before the shuffle that finds its parent, and spread over many tasks for the lookup.
    """
    edges_df = _distinct_edges(pairs_df, *map(col, pairs_df.columns))
    high, low = col("high"), col("low")
    while True:
        endpoints_df = edges_df.select(explode(array(high, low)).alias("node"), low)
        lower_neighbour = when(low < col("node"), low)
        is_converged = (count(lower_neighbour) == 0) | (count("*") == 1)
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min(lower_neighbour).alias("parent"), is_converged.alias("is_settled")
        )
        parents = checkpoint_and_measure(nodes_df.filter(col("parent").isNotNull()))
        if not parents.rows.filter(~col("is_settled")).count():
            return edges_df.toDF("node", "root")
        for endpoint in ("high", "low"):
            parent_lookup = parents.narrow(
                lambda df: df.select("node", "parent").toDF(
                    endpoint, f"{endpoint}_parent"
                )
            )
            edges_df = lookup_join(edges_df, parent_lookup, [endpoint])
        new_high = when(low == col("high_parent"), high).otherwise(col("high_parent"))
        edges_df = _distinct_edges(edges_df, new_high, coalesce("low_parent", low))


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges_df = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return checkpoint(edges_df.filter(col("high") != col("low")).distinct())
