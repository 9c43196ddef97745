"""A depth-limited, histogram-based random forest that scales to any number of rows.

Spark ML caches every row's bootstrap count and node for every tree, which costs kilobytes per row. Here each row is
stored once, as a few bytes of bin indices. At each level, tasks regenerate the bootstrap samples from their seeds and
count rows per node and bin, and a shuffle sums these histograms. Only the totals, whose size depends on the trees,
are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, floor, lit, when

from wardline.models import histograms, trees
from wardline.models.encoding import encoded_terms
from wardline.models.examples import Examples
from wardline.models.grown_forest import GrownForestModel, point
from wardline.operators.draws import RANDOM_KEY
from wardline.operators.ordering import running_totals
from wardline.operators.staging import checkpoint
from wardline.plans.features import LABEL

_BINNING_BATCH_SIZE = 1_000_000
_MAX_BINS = 32
_BLOCKS_PER_TASK = 32
_CELLS_PER_PASS = 1_000_000
# Maximum number of cells counted for the histogram caches per level. Each takes 32 bytes on the driver.
_MAX_CACHED_CELLS = 5_000_000
_TREES_PER_GROUP = 20

# (tree id, sampled cells, counts) for each tree that is still growing.
_LevelHistograms = Iterator[tuple[int, np.ndarray, np.ndarray]]

cloudpickle.register_pickle_by_value(histograms)


class HistogramForestModel(GrownForestModel):
    """A forest whose table also stores each tree's impurity decrease per feature."""

    SCHEMA = f"{GrownForestModel.SCHEMA}, gains array<double>"

    def impurity_shares(self) -> np.ndarray:
        """Return each feature's share of the impurity decrease, averaged over the trees with at least one split."""
        gains = np.array([row.gains for row in self.table.select("gains").collect()])
        gains = gains[gains.any(axis=1)]
        return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )


def fit_histogram_forest(
    examples: Examples, num_trees: int, max_depth: int, min_leaf_rows: int, seed: int
) -> HistogramForestModel:
    """Fit ``num_trees`` trees level by level, each bootstrapped from all rows, with balanced class weights."""
    num_numeric = sum(
        term.category is None for term in encoded_terms(examples.encoder.stages)
    )
    bin_values = _compute_bins(_count_feature_values(examples), num_numeric)
    blocks = _build_binned_blocks(examples, bin_values)
    num_bins = list(map(len, bin_values))
    class_weights = 1 / np.maximum([examples.negatives, examples.positives], 1)
    tree_seeds = np.random.default_rng(seed % 2**64).integers(2**63, size=num_trees)
    builders = [
        histograms.TreeBuilder(
            num_numeric, num_bins, class_weights, np.random.default_rng(tree_seed)
        )
        for tree_seed in tree_seeds
    ]
    caches = dict(enumerate(map(histograms.HistogramCache, builders)))
    for depth in range(max(max_depth, 1)):
        active_builders = {
            tree_id: builder
            for tree_id, builder in enumerate(builders)
            if len(builder.open)
        }
        caches = {
            tree_id: cache
            for tree_id, cache in caches.items()
            if tree_id in active_builders
        }
        if (
            sum(len(cache.wanted()) for cache in caches.values()) * sum(num_bins)
            > _MAX_CACHED_CELLS
        ):
            caches = {}
        level_histograms = (
            _build_histograms_by_subtraction(blocks, caches, seed)
            if caches
            else _build_histograms_directly(blocks, active_builders, seed)
        )
        for tree_id, cells, counts in level_histograms:
            if depth == 0:
                builders[tree_id].start(counts[-1])
            if depth < max_depth:
                builders[tree_id].split(cells, counts[:-1], min_leaf_rows)

    fitted_trees = [builder.finish(bin_values) for builder in builders]
    table = {
        "tree_group": [tree_id // _TREES_PER_GROUP for tree_id in range(num_trees)],
        "numeric": [num_numeric] * num_trees,
        "level_ends": list(map(_level_end_offsets, fitted_trees)),
        "nodes": [tree.tobytes() for tree in fitted_trees],
        "gains": [builder.gains for builder in builders],
    }
    forest_df = checkpoint(
        examples.rows.sparkSession.createDataFrame(
            pa.table(table), HistogramForestModel.SCHEMA
        )
    )
    return HistogramForestModel(forest_df)


def _count_feature_values(examples: Examples) -> DataFrame:
    """Count rows per feature ``column`` and encoded ``value``. Only distinct values are encoded."""
    terms = encoded_terms(examples.encoder.stages)
    source_columns = {
        term.feature: "number" if term.category is None else "category"
        for term in terms
    }
    feature_index = (
        array_position(lit(list(source_columns)), col("feature")) - 1
    ).cast("int")
    features = [col(source).alias(name) for name, source in source_columns.items()]
    values = examples.value_counts.select(
        feature_index.alias("_column"), col("count").alias("_rows"), *features
    )
    column = col("_column")
    encoded = examples.encoder.transform(values.filter(column >= 0))
    return encoded.groupBy(column.alias("column"), point()[column].alias("value")).agg(
        F.sum("_rows").alias("count")
    )


def _compute_bins(counts: DataFrame, num_numeric: int) -> list[np.ndarray]:
    """Return each feature's sorted bin values: its categories, or the upper edges of roughly equal-frequency bins."""
    column, value = col("column"), col("value")
    ranked = running_totals(
        counts.withColumn("kinds", lit(1)),
        ["column"],
        [value],
        ["count", "kinds"],
        along=value,
    )
    quantile = floor(
        _MAX_BINS * (col("count_before") + col("count") / 2) / col("count_total")
    )
    bin_id = when(
        (column < num_numeric) & (col("kinds_total") > _MAX_BINS), quantile
    ).otherwise(col("kinds_before"))
    bins = ranked.groupBy(column, bin_id.alias("bin")).agg(F.min(value), F.max(value))
    columns, _, lows, highs = np.array(sorted(bins.collect())).T
    bin_values = []
    for index in np.unique(columns):
        low = lows[columns == index]
        high = highs[columns == index]
        midpoints = np.fmin(
            np.fmax(high[:-1] / 2 + low[1:] / 2, high[:-1]),
            np.nextafter(low[1:], -np.inf),
        )
        bin_values.append(np.append(midpoints, np.inf) if index < num_numeric else high)
    return bin_values


def _build_binned_blocks(
    examples: Examples, bin_values: Sequence[np.ndarray]
) -> DataFrame:
    """Bin the examples and pack them into one row per block.

    The random keys determine block membership and row order, so the trees are reproducible on any cluster. Rows are
    binned map-side and shuffled in per-block chunks, so Spark sorts only those chunks.
    """
    record_dtype = np.dtype(
        [
            ("draw", "<i8"),
            (
                "row",
                np.min_scalar_type(max(map(len, bin_values))),
                (len(bin_values) + 1,),
            ),
        ]
    )
    num_blocks = math.ceil(examples.count / trees.POINTS_AT_ONCE)
    schema = "block int, rows binary"

    def split_by_block(buffer: Sequence[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(buffer)
        rows = rows.take(np.argsort(rows["draw"] % num_blocks))
        block_ids, starts = np.unique(rows["draw"] % num_blocks, return_index=True)
        payloads = [chunk.tobytes() for chunk in np.split(rows, starts[1:])]
        return pa.record_batch({"block": block_ids.astype(np.int32), "rows": payloads})

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            bins = [
                np.searchsorted(*pair)
                for pair in zip(bin_values, trees.as_points(batch["point"]).T)
            ]
            rows = np.empty(len(batch), record_dtype)
            rows["draw"], rows["row"] = batch[RANDOM_KEY].to_numpy(), np.column_stack(
                [*bins, batch[LABEL].to_numpy()]
            )
            buffer.append(rows)
            if sum(map(len, buffer)) >= _BINNING_BATCH_SIZE:
                yield split_by_block(buffer)
                buffer = []
        if buffer:
            yield split_by_block(buffer)

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(chunks["rows"].to_pylist()), record_dtype)
        return pa.table(
            {
                "block": chunks["block"][:1],
                "rows": [rows["row"][np.argsort(rows["draw"])].tobytes()],
            }
        )

    parallelism = examples.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_blocks, parallelism * math.ceil(num_blocks / parallelism / _BLOCKS_PER_TASK)
    )
    encoded = examples.encoder.transform(examples.drawn_rows()).select(
        RANDOM_KEY, LABEL, point()
    )
    grouped = (
        encoded.mapInArrow(bin_rows, schema)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )
    return checkpoint(grouped.applyInArrow(merge_chunks, schema))


def _build_histograms_directly(
    blocks: DataFrame, builders: Mapping[int, histograms.TreeBuilder], seed: int
) -> _LevelHistograms:
    """Scan all rows, counting only the cells sampled for open nodes. Scales to any number of nodes and categories."""
    sampled_cells = (
        (tree_id, builder.draw_cells()) for tree_id, builder in builders.items()
    )
    for requests in _plan_passes(sampled_cells, 1):
        for tree_id, counts in _aggregate_histograms(
            blocks, histograms.BinnedBlock.count, builders, requests, seed
        ):
            yield tree_id, requests[tree_id], counts


def _build_histograms_by_subtraction(
    blocks: DataFrame, caches: Mapping[int, histograms.HistogramCache], seed: int
) -> _LevelHistograms:
    """Yield the same result as ``_build_histograms_directly``, counting all bins of only each split's smaller child."""
    builders = {tree_id: cache.sapling for tree_id, cache in caches.items()}
    nodes_to_count = ((tree_id, cache.wanted()) for tree_id, cache in caches.items())
    for requests in _plan_passes(nodes_to_count, builders[min(builders)].sizes.sum()):
        for tree_id, counts in _aggregate_histograms(
            blocks, histograms.BinnedBlock.count_bins, builders, requests, seed
        ):
            cells = builders[tree_id].draw_cells()
            yield tree_id, cells, caches[tree_id].descend(counts, cells)


def _plan_passes(
    requests: Iterable[tuple[int, np.ndarray]], cells_per_item: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield the cells or nodes to count, keyed by tree id, in batches that fit in a task's memory."""
    batch, num_cells = {}, 0
    for tree_id, items in requests:
        batch[tree_id] = items
        num_cells += items.shape[-1] * cells_per_item
        if num_cells >= _CELLS_PER_PASS:
            yield batch
            batch, num_cells = {}, 0
    if batch:
        yield batch


def _aggregate_histograms(
    blocks: DataFrame,
    count_fn: Callable,
    builders: Mapping[int, histograms.TreeBuilder],
    requests: dict,
    seed: int,
) -> list[tuple[int, np.ndarray]]:
    """Return each requested tree's id and the sum of its ``count_fn`` results over all blocks."""
    num_numeric = builders[min(requests)].numeric
    num_bins = builders[min(requests)].sizes.tolist()
    payload = {
        tree_id: (builders[tree_id].nodes, items) for tree_id, items in requests.items()
    }
    broadcast = blocks.sparkSession.sparkContext.broadcast(payload)
    bin_dtype = np.min_scalar_type(max(num_bins))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_tree = {}
        for block_row in (row for batch in batches for row in batch.to_pylist()):
            block = histograms.BinnedBlock(
                np.frombuffer(block_row["rows"], bin_dtype).reshape(
                    -1, len(num_bins) + 1
                ),
                num_numeric,
                num_bins,
            )
            for tree_id, (tree, items) in broadcast.value.items():
                rng = np.random.default_rng([seed % 2**64, tree_id, block_row["block"]])
                counts_by_tree[tree_id] = counts_by_tree.get(tree_id, 0) + count_fn(
                    block, tree, items, rng
                )
        for tree_id, counts in counts_by_tree.items():
            yield pa.record_batch(
                {"tree": [tree_id], "counts": [counts.astype(np.int64).tobytes()]}
            )

    def sum_partial_counts(partials: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(partial.as_buffer(), np.int64)
            for partial in partials["counts"]
        )
        return pa.table({"tree": partials["tree"][:1], "counts": [counts.tobytes()]})

    schema = "tree long, counts binary"
    totals = (
        blocks.mapInArrow(compute_partial_counts, schema)
        .groupBy("tree")
        .applyInArrow(sum_partial_counts, schema)
        .toArrow()
    )
    broadcast.destroy()
    return [
        (row["tree"], np.frombuffer(row["counts"], np.int64).reshape(-1, 2))
        for row in totals.to_pylist()
    ]


def _level_end_offsets(tree: np.ndarray) -> list[int]:
    offsets = [1]
    while offsets[-1] < len(tree):
        offsets.append(int(tree["first_child"][: offsets[-1]].max()) + 2)
    return offsets
