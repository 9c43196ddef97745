"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def iter_batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to at most the budget. A larger item is a run of its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + budget, "right")),
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``count`` numbers from each ``start``, one after the other."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from their predecessor in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a partition that is sorted by its keys into tables of whole groups, each with its rows' group numbers.

    Unlike ``applyInArrow``, this passes many small groups to one call.
    """
    open_group: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*open_group, batch])
        groups = np.cumsum(run_start_mask(*[table[key].to_numpy() for key in keys])) - 1
        closed = int(np.searchsorted(groups, groups[-1]))
        if closed:
            yield table.slice(0, closed), groups[:closed]
        open_group = table.slice(closed).to_batches()
    if open_group:
        table = pa.Table.from_batches(open_group)
        yield table, np.zeros(len(table), np.int64)


def to_code_points(text: str) -> np.ndarray:
    """The text's characters as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iter_decoded_texts(texts: pa.Array) -> Iterator[str]:
    """The values of a text column without nulls, one at a time. Bytes that are not UTF-8 become U+FFFD."""
    return (
        text.as_py().decode(errors="replace") for text in texts.cast(pa.large_binary())
    )


class HashPowers:
    """The factors of ``SpanHashes``, which are the same for all sequences of up to this length."""

    def __init__(self, length: int):
        self.weights = np.cumprod(np.full(length, _HASH_BASE, np.uint64))
        self.shifts = np.ones(length + 1, np.uint64)
        np.cumprod(np.full(length, _INVERSE_HASH_BASE, np.uint64), out=self.shifts[1:])


class SpanHashes:
    """Polynomial hashes, modulo 2**64, of any span of a sequence in constant time.

    Many sequences can share their ``powers``. One that is too long for them gets its own.
    """

    def __init__(self, symbols: np.ndarray, powers: HashPowers | None = None):
        if powers is None or len(powers.weights) < len(symbols):
            powers = HashPowers(len(symbols))
        self._shifts = powers.shifts
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms = np.add(symbols, np.uint64(1), out=self._sums[1:])
        terms *= powers.weights[: len(symbols)]
        np.cumsum(terms, out=terms)

    def of(
        self, starts: np.ndarray, ends: np.ndarray, moved_by: np.ndarray | int
    ) -> np.ndarray:
        """The spans' hashes as if they began ``moved_by`` places earlier. Hashes of adjoining spans add up."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[moved_by]
