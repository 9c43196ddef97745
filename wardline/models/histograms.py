"""Level-wise decision tree training from histograms that can be summed across blocks of rows.

A block stores each row's label and one bin index per feature. A bin is a numeric range or a single category. During
training, the split values in a tree's nodes are bin indices.
"""

import math
from collections.abc import Sequence

import numpy as np

from wardline.models import trees

# Maps each of 65,536 equally likely values to a row's bootstrap count, which is Poisson with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.float64)
_MAX_BUNDLE_BINS = 400
_MAX_DENSE_CELLS = 2**20


class BinnedBlock:
    """A block of binned rows in a task. Low-cardinality columns are bundled so they can be counted in one pass."""

    def __init__(self, rows: np.ndarray, numeric: int, num_bins: Sequence[int]):
        self.labels = rows[:, -1].astype(np.int64)
        self.sizes = num_bins
        self.points = trees.Points(rows[:, :-1], numeric)
        self.codes = (2 * self.points.columns.astype(np.int64) + self.labels).astype(
            np.min_scalar_type(2 * max(num_bins))
        )
        self.bundles = []
        remaining = sorted(range(len(num_bins)), key=num_bins.__getitem__)
        while remaining:
            columns = [remaining.pop()]
            while (
                remaining
                and math.prod(num_bins[column] for column in [*columns, remaining[0]])
                <= _MAX_BUNDLE_BINS
            ):
                columns.append(remaining.pop(0))
            shape = [*(num_bins[column] for column in columns), 2]
            self.bundles.append(
                (columns, shape, np.ravel_multi_index(rows[:, [*columns, -1]].T, shape))
            )

    def count(
        self, tree: np.ndarray, cells: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return bootstrap class counts for each (node, column, bin) in ``cells``.

        An extra last row holds the class totals if the tree is only a root, and zeros otherwise.
        """
        weights = _POISSON_LOOKUP.take(self._outcomes(rng))
        leaves, leaf_indices = self.points.route(tree)
        nodes = np.searchsorted(leaves, cells[0])
        leaf_indices = leaf_indices.astype(np.int64)
        counts = np.zeros((len(nodes) + 1, 2))
        for columns, shape, codes in self.bundles:
            size = math.prod(shape)
            keys = leaf_indices * size
            keys += codes
            if len(columns) == 1 and len(leaves) * size > _MAX_DENSE_CELLS:
                cell_indices = np.flatnonzero(cells[1] == columns[0])
                cell_keys = (nodes[cell_indices] * size + 2 * cells[2, cell_indices])[
                    :, None
                ] + [0, 1]
                unique_keys, inverse = np.unique(
                    np.append(keys, cell_keys), return_inverse=True
                )
                counts[cell_indices] = np.bincount(
                    inverse[: len(keys)], weights, len(unique_keys)
                )[inverse[len(keys) :]].reshape(-1, 2)
                continue
            joint = np.bincount(keys, weights, len(leaves) * size).reshape(-1, *shape)
            for axis, column in enumerate(columns, 1):
                cell_indices = np.flatnonzero(cells[1] == column)
                for label in (0, 1):
                    marginal = np.einsum(
                        joint[..., label], range(len(shape)), [0, axis]
                    )
                    counts[cell_indices, label] = marginal[
                        nodes[cell_indices], cells[2, cell_indices]
                    ]
        if len(tree) == 1:
            counts[-1] = np.bincount(self.labels, weights, 2)
        return counts

    def count_bins(
        self, tree: np.ndarray, leaves: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return bootstrap class counts for every bin of the given leaves. Rows in other leaves are not read."""
        if len(tree) == 1:
            return self._count_root(rng)[None]
        rows, leaf_indices = self.points.members(tree, leaves)
        random_bits = self._outcomes(rng).take(rows)
        in_bag = np.flatnonzero(random_bits >= int(_POISSON_LOOKUP.searchsorted(1.0)))
        rows = rows.take(in_bag)
        weights = _POISSON_LOOKUP.take(random_bits.take(in_bag))
        leaf_indices = leaf_indices.take(in_bag).astype(
            np.min_scalar_type(2 * len(leaves) * max(self.sizes))
        )
        counts = []
        for codes, num_bins in zip(self.codes, self.sizes):
            keys = leaf_indices * (2 * num_bins)
            keys += codes.take(rows)
            counts.append(
                np.bincount(keys, weights, 2 * len(leaves) * num_bins).reshape(
                    -1, num_bins, 2
                )
            )
        return np.concatenate(counts, axis=1)

    def _count_root(self, rng: np.random.Generator) -> np.ndarray:
        weights = _POISSON_LOOKUP.take(self._outcomes(rng))
        counts_by_column = {}
        for columns, shape, codes in self.bundles:
            joint = np.bincount(codes, weights, math.prod(shape)).reshape(shape)
            for axis, column in enumerate(columns):
                counts_by_column[column] = np.einsum(
                    joint, range(len(shape)), [axis, len(columns)]
                )
        return np.concatenate(
            [counts_by_column[column] for column in sorted(counts_by_column)]
        )

    def _outcomes(self, rng: np.random.Generator) -> np.ndarray:
        """Generate 16 random bits for each row."""
        raw_bits = rng.bit_generator.random_raw(math.ceil(len(self.labels) / 4))
        return raw_bits.astype("<u8", copy=False).view("<u2")[: len(self.labels)]


class TreeBuilder:
    """Builds a tree level by level and tracks the impurity decrease per column."""

    def __init__(
        self,
        numeric: int,
        num_bins: Sequence[int],
        class_weights: np.ndarray,
        rng: np.random.Generator,
    ):
        self.numeric = numeric
        self.sizes = np.array(num_bins)
        self.class_weights = class_weights
        self.chance = rng
        self.nodes = self._leaves(np.zeros((1, 2)))
        self.gains = np.zeros(len(num_bins))
        self.open = np.array([0])
        self.class_rows = np.zeros((1, 2))

    def draw_cells(self) -> np.ndarray:
        """Return the (node, column, bin) cells to count.

        Each open node samples ``ceil(sqrt(n))`` of the ``n`` numeric features and one-hot indicators.
        """
        slots = np.where(np.arange(len(self.sizes)) < self.numeric, 1, self.sizes)
        ends = slots.cumsum()
        subset_size = math.ceil(math.sqrt(slots.sum()))
        sampled = np.concatenate(
            [
                self.chance.choice(ends[-1], subset_size, replace=False)
                for _ in self.open
            ]
        )
        columns = np.searchsorted(ends, sampled, side="right")
        widths = np.where(columns < self.numeric, self.sizes[columns], 1)
        cells = np.stack(
            [self.open.repeat(subset_size), columns, sampled - (ends - slots)[columns]]
        ).repeat(widths, axis=1)
        cells[2] += np.arange(widths.sum()) - (widths.cumsum() - widths).repeat(widths)
        return cells

    def start(self, class_counts: np.ndarray) -> None:
        """Initialise the root from the class counts of its bootstrap sample."""
        self.class_rows = class_counts[None]
        self.nodes = self._leaves(self.class_rows)

    def split(self, cells: np.ndarray, counts: np.ndarray, min_leaf_rows: int) -> None:
        """Split each open node to minimise Gini impurity, subject to ``min_leaf_rows`` and a positive gain."""
        nodes, columns, bins = cells
        cumulative = counts.cumsum(axis=0)
        left_counts = (
            cumulative
            - (cumulative - counts)[
                np.arange(len(bins)) - np.where(columns < self.numeric, bins, 0)
            ]
        )
        split_counts = np.stack(
            [left_counts, self.class_rows[nodes] - left_counts], axis=1
        )
        valid_splits = np.flatnonzero(
            split_counts.sum(axis=2).min(axis=1) >= max(min_leaf_rows, 1)
        )
        weighted = split_counts[valid_splits] * self.class_weights
        weights = weighted.sum(axis=2)
        gains = (
            np.diff(weighted[..., 1] / weights)[:, 0] ** 2
            * weights.prod(axis=1)
            / weights.sum(axis=1)
        )
        ranked = np.lexsort([-gains, nodes[valid_splits]])
        best_indices = ranked[
            np.unique(nodes[valid_splits][ranked], return_index=True)[1]
        ]
        best_indices = best_indices[gains[best_indices] > 0]
        best_splits = valid_splits[best_indices]

        parents = nodes[best_splits]
        child_counts = split_counts[best_splits].reshape(-1, 2)
        self.gains += np.bincount(
            columns[best_splits], gains[best_indices], len(self.sizes)
        )
        self.nodes["column"][parents], self.nodes["value"][parents] = (
            columns[best_splits],
            bins[best_splits],
        )
        self.nodes["first_child"][parents] = len(self.nodes) + 2 * np.arange(
            len(best_splits)
        )
        self.open = len(self.nodes) + np.flatnonzero(child_counts.all(axis=1))
        self.nodes = np.concatenate([self.nodes, self._leaves(child_counts)])
        self.class_rows = np.concatenate([self.class_rows, child_counts])

    def finish(self, bin_values: Sequence[np.ndarray]) -> np.ndarray:
        """Return the tree with each bin index replaced by its upper edge or category from ``bin_values``."""
        tree = self.nodes.copy()
        for column, values in enumerate(bin_values):
            mask = tree["column"] == column
            tree["value"][mask] = values[tree["value"][mask].astype(np.int64)]
        return tree

    def _leaves(self, class_counts: np.ndarray) -> np.ndarray:
        negatives, positives = (class_counts * self.class_weights).T
        leaves = np.zeros(len(class_counts), trees.NODE)
        leaves["column"], leaves["admitted_share"] = trees.LEAF, positives / np.where(
            positives, positives + negatives, 1
        )
        return leaves


class HistogramCache:
    """Per-bin class counts for a tree's deepest counted level, cached for histogram subtraction.

    Only the smaller child of each split has to be counted; subtracting it from the parent gives its sibling.
    """

    def __init__(self, builder: TreeBuilder):
        self.sapling, self.first, self.end = builder, 0, 0
        self.counts = np.zeros((0, builder.sizes.sum(), 2), np.int64)

    def wanted(self) -> np.ndarray:
        """Return the nodes to count next: the root, or the smaller child of each new split."""
        if not self.end:
            return np.array([0])
        sibling_sizes = self.sapling.class_rows[self.end :].sum(axis=1).reshape(-1, 2)
        return (
            self.end + 2 * np.arange(len(sibling_sizes)) + sibling_sizes.argmin(axis=1)
        )

    def descend(self, node_counts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Advance the cache one level, given the ``count_bins`` result for the ``wanted`` nodes.

        Return the counts that ``BinnedBlock.count`` would give for ``cells``.
        """
        nodes = self.sapling.nodes
        num_bins = self.sapling.sizes
        level_counts = node_counts = node_counts.reshape(-1, num_bins.sum(), 2)
        if self.end:
            parent_counts = self.counts[
                nodes["column"][self.first : self.end] != trees.LEAF
            ]
            level_counts = (parent_counts - node_counts).repeat(2, axis=0)
            level_counts[self.wanted() - self.end] = node_counts
        self.counts, self.first, self.end = level_counts, self.end, len(nodes)
        bins = (num_bins.cumsum() - num_bins)[cells[1]] + cells[2]
        return np.vstack(
            [
                level_counts[cells[0] - self.first, bins],
                level_counts[0, : num_bins[0]].sum(axis=0),
            ]
        )
