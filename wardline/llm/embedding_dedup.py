"""Near-duplicate detection for embeddings: compare vectors that share a spherical-cap filter by exact cosine similarity.

Three steps avoid quadratic cost on large groups of duplicates. Identical vectors collapse into one weighted point.
Points within half the threshold angle of a common centroid form a clique (``core``), whose pairs all match by the
triangle inequality and need no comparison. The remaining points in a dense filter bucket are compared in tiles, which
emit counts and spanning forests instead of pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardline.functions.binding import let
from wardline.llm.arrays import iter_complete_groups
from wardline.llm.components import (
    TILE_KEYS,
    UnionFind,
    connected_components,
    with_tiles,
)
from wardline.llm.spherical_caps import CapFilters
from wardline.llm.vectors import (
    as_matrix,
    is_finite,
    deduplicate_vectors,
    normalise_rows,
)
from wardline.operators.joins import lookup_join
from wardline.operators.staging import checkpoint, ensure_parallelism

MIN_COSINE = 0.95
MISS_RATE = 1e-5
BLOCK_ROWS = 256

_FALSE_COLLISIONS_PER_FILTER = 1 / 32
_MIN_POINTS = 1000
_DENSE_BUCKET_THRESHOLD = 16
_ROUNDING_TOLERANCE = 1e-9
_BATCH_SIZE = 2048
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    block_rows: int = BLOCK_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return one row per ``vec_id``.

    Each row has ``n_links`` (the number of matching vectors), ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether it is the component's representative).

    Pairs below ``min_cosine`` never match. A pair exactly at the threshold is missed with a probability of about
    ``miss_rate`` regardless of table size, and more similar pairs are missed far less often. Vectors that are null,
    empty or zero, or contain null or non-finite values, match nothing. Shorter vectors are zero-padded.

    Rows with a null id are dropped, and duplicate ids keep their smallest valid vector. Other columns are ignored,
    and empty input gives empty output. ``block_rows`` limits how much of a dense bucket one task processes and does
    not affect the result.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("The cosine and the miss rate must lie between 0 and 1")
    vector = col("embedding")
    deduplicated_df = checkpoint(
        deduplicate_vectors(
            vectors, is_finite(vector) & exists(vector, lambda value: value != 0)
        )
    )
    by_vector = deduplicated_df.filter(vector.isNotNull()).groupBy(vector)
    points_df = checkpoint(
        by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    num_points, dimensions = points_df.agg(
        count("*"), F.max(array_size(vector))
    ).first()
    cap_fraction = _FALSE_COLLISIONS_PER_FILTER / max(num_points, _MIN_POINTS)
    filters = CapFilters.design(
        dimensions or 1, cap_fraction, min_cosine, miss_rate, seed
    )

    candidates_df = _with_cliques(
        _find_colliding_points(points_df, filters), min_cosine
    )
    compare = partial(
        _compare_tiles, dimensions=filters.dimensions, min_cosine=min_cosine
    )
    tile_edges_df = _assign_tiles(candidates_df, block_rows).mapInArrow(
        compare, "node long, other long, links long"
    )
    edges_df = checkpoint(tile_edges_df.unionByName(_build_clique_edges(candidates_df)))

    matched_df = (
        points_df.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter(col("n_links") > 0)
        .join(connected_components(edges_df.select("node", "other")), "node", "left")
    )
    # Use a 128-bit hash as the join key to avoid shuffling the vectors again.
    digest_cols = [xxhash64(lit(name), vector).alias(name) for name in _DIGEST_COLUMNS]
    results_df = matched_df.select(
        *digest_cols, "n_links", coalesce("root", "node").alias("root")
    )
    component_id = coalesce("root", "vec_id")
    return lookup_join(
        deduplicated_df.select("vec_id", *digest_cols), results_df, _DIGEST_COLUMNS
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _find_colliding_points(points_df: DataFrame, filters: CapFilters) -> DataFrame:
    """Return the points that share a filter bucket, with their shared ``filters`` and the largest one (``busiest``).

    Only ids are shuffled when grouping by filter.
    """
    assignments_df = checkpoint(
        ensure_parallelism(points_df).mapInArrow(
            partial(_assign_filters, filters=filters), "node long, filter long"
        )
    )
    # Similar points share many filters, so deduplicate buckets that have the same members.
    signature_aggs = {
        "size": count("*"),
        "first": F.min("node"),
        "checksum": bit_xor(F.hash("node")),
    }
    shared_buckets_df = (
        assignments_df.groupBy("filter")
        .agg(*[expr.alias(name) for name, expr in signature_aggs.items()])
        .filter(col("size") > 1)
        .groupBy(*signature_aggs)
        .agg(F.min("filter").alias("filter"))
        .select("filter", "size")
    )
    point_filters_df = (
        lookup_join(assignments_df, shared_buckets_df, ["filter"], "inner")
        .groupBy("node")
        .agg(
            collect_list("filter").alias("filters"),
            F.max(struct("size", "filter")).alias("busiest"),
        )
    )
    return checkpoint(points_df.join(point_filters_df, "node"))


def _assign_filters(
    batches: Iterator[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    rotation = filters.rotation()
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            chunk = batch.slice(start, _BATCH_SIZE)
            unit_vectors = (
                normalise_rows(as_matrix(chunk["embedding"], filters.dimensions))
                @ rotation
            )
            row_indices, filter_ids = np.hstack(
                [filters.passed(unit_vectors, code) for code in range(filters.codes)]
            )
            yield pa.record_batch(
                {"node": chunk["node"].take(row_indices), "filter": filter_ids}
            )


def _with_cliques(candidates_df: DataFrame, min_cosine: float) -> DataFrame:
    """Set ``core`` to a point's largest bucket if that bucket is dense and the point is close enough to its centroid."""
    dense_bucket = when(
        col("busiest.size") >= _DENSE_BUCKET_THRESHOLD, col("busiest.filter")
    ).alias("crowd")
    centroids_df = (
        candidates_df.filter(dense_bucket.isNotNull())
        .select(
            dense_bucket,
            posexplode(_l2_normalize(col("embedding"))).alias("axis", "value"),
        )
        .groupBy("crowd", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("crowd")
        .agg(array_sort(collect_list(struct("axis", "value")))["value"].alias("sum"))
        .select("crowd", _l2_normalize(col("sum")).alias("centre"))
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    is_near_centroid = (
        _dot(_l2_normalize(col("embedding")), col("centre"))
        >= half_angle_cosine + _ROUNDING_TOLERANCE
    )
    clique_id = when(col("crowd").isNotNull() & is_near_centroid, col("crowd")).alias(
        "core"
    )
    with_centroids_df = lookup_join(
        candidates_df.select("*", dense_bucket), centroids_df, ["crowd"]
    )
    return checkpoint(
        with_centroids_df.select("node", "copies", "embedding", "filters", clique_id)
    )


def _build_clique_edges(candidates_df: DataFrame) -> DataFrame:
    members_df = candidates_df.filter(col("core").isNotNull()).select(
        "core", "node", "copies"
    )
    cliques_df = members_df.groupBy("core").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    with_sizes_df = lookup_join(members_df, cliques_df, ["core"], "inner")
    return with_sizes_df.select(
        "node", "other", (col("size") - col("copies")).alias("links")
    )


def _assign_tiles(candidates_df: DataFrame, block_rows: int) -> DataFrame:
    """Partition each bucket's points into tiles.

    The bucket's largest clique gets separate blocks, which are never compared with each other.
    """
    members_df = candidates_df.withColumn("filter", explode("filters"))
    largest_clique = F.max(when(col("core").isNotNull(), struct("count", "core")))
    clique_size = coalesce(largest_clique["count"], lit(0))
    layouts_df = (
        members_df.groupBy("filter", "core")
        .count()
        .groupBy("filter")
        .agg(
            largest_clique["core"].alias("main_core"),
            ceil(clique_size / block_rows).alias("core_blocks"),
            ceil((F.sum("count") - clique_size) / block_rows).alias("loose_blocks"),
        )
    )
    other_blocks = col("loose_blocks")
    clique_blocks = col("core_blocks")
    node_hash = xxhash64("node")
    in_main_clique = col("core") == col("main_core")
    tiles_df = with_tiles(
        lookup_join(
            members_df, layouts_df.filter(other_blocks > 0), ["filter"], "inner"
        ),
        block=when(
            in_main_clique, other_blocks + pmod(node_hash, clique_blocks)
        ).otherwise(pmod(node_hash, other_blocks)),
        partner_blocks=when(in_main_clique, other_blocks).otherwise(
            other_blocks + clique_blocks
        ),
    )
    projected_df = tiles_df.select(
        *candidates_df.columns, "filter", "block", *TILE_KEYS
    )
    return projected_df.repartition("filter", *TILE_KEYS).sortWithinPartitions(
        "filter", *TILE_KEYS
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], dimensions: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the match count and tile-local component root of each point with new matches in a tile."""
    for table, tile_ids in iter_complete_groups(batches, ["filter", *TILE_KEYS]):
        unit_vectors = normalise_rows(as_matrix(table["embedding"], dimensions))
        tile_ends = np.cumsum(np.bincount(tile_ids)).tolist()
        edge_batches = []
        for start, end in zip([0, *tile_ends], tile_ends):
            is_match = unit_vectors[start:end] @ unit_vectors[start:end].T >= min_cosine
            np.fill_diagonal(is_match, False)
            if is_match.any():
                edge_batches.append(
                    _collect_new_edges(
                        table.slice(start, end - start), np.triu(is_match)
                    )
                )
        if edge_batches:
            yield pa.concat_batches(edge_batches)


def _collect_new_edges(tile: pa.Table, is_match: np.ndarray) -> pa.RecordBatch:
    """Build a tile's edges, excluding pairs already counted by a clique, another tile or an earlier filter."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    clique_ids = tile["core"].fill_null(-1).to_numpy()
    is_match &= (clique_ids[:, None] != clique_ids) | (clique_ids < 0)
    if tile["low_block"][0] != tile["high_block"][0]:
        is_match &= blocks[:, None] != blocks
    filter_lists = tile["filters"].combine_chunks()
    row_indices = np.repeat(np.arange(len(tile)), pc.list_value_length(filter_lists))
    filter_ids = filter_lists.flatten().to_numpy()
    is_earlier = filter_ids < tile["filter"][0].as_py()
    earlier_filters, column_indices = np.unique(
        filter_ids[is_earlier], return_inverse=True
    )
    for start in range(0, len(earlier_filters), _BATCH_SIZE):
        in_batch = (column_indices >= start) & (column_indices < start + _BATCH_SIZE)
        membership = np.zeros(
            (len(tile), min(_BATCH_SIZE, len(earlier_filters) - start)), np.float32
        )
        membership[
            row_indices[is_earlier][in_batch], column_indices[in_batch] - start
        ] = 1
        is_match &= membership @ membership.T == 0
    forest = UnionFind(len(tile))
    forest.link(*np.nonzero(is_match))
    match_counts = (is_match | is_match.T) @ tile["copies"].to_numpy()
    return pa.record_batch(
        {"node": nodes, "other": nodes[forest.roots], "links": match_counts}
    ).filter(match_counts > 0)


def _l2_normalize(vector: Column) -> Column:
    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda bound_divisor: transform(
                values, lambda value: value / bound_divisor
            ),
        )

    doubles = vector.cast("array<double>")
    scaled = divide_elements(doubles, greatest(array_max(doubles), -array_min(doubles)))
    return let(
        scaled, lambda values: divide_elements(values, sqrt(_dot(values, values)))
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: coalesce(x * y, lit(0.0)))
    return aggregate(products, lit(0.0), lambda total, product: total + product)
