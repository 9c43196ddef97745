"""Tests for the histogram-based random forest against brute-force counts and splits."""

import numpy as np
import pytest
from wardline.models import histograms
from wardline.plans.features import FeatureSet, value_counts

AGE_AND_WARD = FeatureSet(columns=("age", "ward"), categorical=("ward",))


def test_bootstrap_sample_size_matches_row_count():
    rng = np.random.default_rng(4)
    builder = histograms.TreeBuilder(1, [1], np.ones(2), rng)
    block = histograms.BinnedBlock(np.zeros((80_000, 2), np.uint8), 1, [1])
    assert block.count(builder.nodes, builder.draw_cells(), rng)[-1] == pytest.approx(
        [80_000, 0], rel=0.02
    )


@pytest.mark.parametrize("sizes", [[32, 30, 3, 4], [2, 1, 128, 255], [5, 5, 2, 700]])
def test_histogram_subtraction_matches_direct_counts(sizes):
    rng = np.random.default_rng(5)
    rows = rng.integers(0, [*sizes, 2], (3001, 5)).astype(
        np.min_scalar_type(max(sizes))
    )
    block = histograms.BinnedBlock(rows, 2, sizes)
    builder = histograms.TreeBuilder(2, sizes, np.ones(2), rng)
    cache = histograms.HistogramCache(builder)
    for depth in range(8):
        cells = builder.draw_cells()
        bin_counts = block.count_bins(
            builder.nodes, cache.wanted(), np.random.default_rng(6)
        )
        counts = cache.descend(bin_counts, cells)
        expected = block.count(builder.nodes, cells, np.random.default_rng(6))
        assert counts[:-1].tolist() == expected[:-1].tolist()
        if depth == 0:
            assert counts[-1].tolist() == expected[-1].tolist()
            builder.start(counts[-1])
        else:
            assert bin_counts[:, : sizes[0]].sum() <= builder.class_rows[0].sum() / 2
        builder.split(cells, counts[:-1], 1)
