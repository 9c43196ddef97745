"""Per-island operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. Genes are whole bins.
"""

import bisect
import heapq
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 3
_EMPTIED_BINS = 3
_ORDER_NOISE = 0.02


@dataclass(frozen=True)
class Island:
    """An island's item lengths, bin capacity and random number generator. No length may exceed the capacity."""

    lengths: np.ndarray
    capacity: int
    chance: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population: best-fit decreasing first, then best-fit with increasingly noisy orders."""
        noise = (
            self.chance.standard_normal((population_size, len(self.lengths)))
            * _ORDER_NOISE
            * np.arange(population_size)[:, None]
        )
        return [
            self._best_fit(np.argsort(-sort_keys, kind="stable"))
            for sort_keys in self.lengths * (1 + noise)
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Run ``num_offspring`` steady-state steps and return the fittest ``population_size`` packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            parents = [by_cost[cost] for cost in sorted(by_cost)]
            receiver = parents[self.chance.integers(len(parents), size=2).min()]
            child = self.crossover(
                receiver, donor=parents[self.chance.integers(len(parents))]
            )
            child = (
                self.mutate(child)
                if child is receiver or self.chance.random() < 0.5
                else child
            )
            by_cost[self.cost(child)] = child
            by_cost = {
                cost: by_cost[cost] for cost in sorted(by_cost)[:population_size]
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimise: prefer fewer bins, then uneven loads, which are closer to emptying a bin."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject donor bins that are fuller than their items' receiver bins, and repack the bins they overlap."""
        donor_loads = self.loads(donor)[donor]
        candidate_items = np.flatnonzero(donor_loads > self.loads(receiver)[receiver])
        if not len(candidate_items):
            return receiver
        sampled_items = self.chance.choice(candidate_items, 2 * _INJECTED_BINS)
        is_injected = _same_bin_mask(
            donor,
            sampled_items[np.argsort(donor_loads[sampled_items])[-_INJECTED_BINS:]],
        )
        child = np.where(_same_bin_mask(receiver, is_injected), _UNASSIGNED, receiver)
        child[is_injected] = (
            receiver.max() + 1 + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few bins, sampled in proportion to their free space, and repack their items."""
        free_space = self.capacity - self.loads(packing)
        if not free_space.any():
            return packing
        emptied_bins = self.chance.choice(
            len(free_space), _EMPTIED_BINS, p=free_space / free_space.sum()
        )
        return self._repair(
            np.where(np.isin(packing, emptied_bins), _UNASSIGNED, packing)
        )

    def _best_fit(self, order: np.ndarray) -> np.ndarray:
        open_bins, assignments, num_bins = [], [], 0
        for length in self.lengths[order].tolist():
            index = bisect.bisect_left(open_bins, (length,))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, num_bins)
            )
            if free_space > length:
                bisect.insort(open_bins, (free_space - length, bin_id))
            assignments.append(bin_id)
            num_bins += bin_id == num_bins
        packing = np.empty(len(order), np.int64)
        packing[order] = assignments
        return packing

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert unassigned items using best-fit decreasing.

        An item that fits in no open bin replaces a shorter item if possible, and otherwise opens a new bin.
        """
        unassigned_heap = sorted(
            (-self.lengths[item], item)
            for item in np.flatnonzero(packing == _UNASSIGNED)
        )
        free_space = np.append(
            self.capacity - self.loads(packing),
            np.full(len(unassigned_heap) + 1, self.capacity),
        )
        available_bins = np.flatnonzero(free_space)
        movable_items = np.flatnonzero(free_space[packing])
        while unassigned_heap:
            _, item = heapq.heappop(unassigned_heap)
            length = self.lengths[item]
            feasible_bins = available_bins[free_space[available_bins] >= length]
            target_bin = feasible_bins[free_space[feasible_bins].argmin()]
            if free_space[target_bin] == self.capacity:
                load_deltas = length - self.lengths[movable_items]
                bins = packing[movable_items]
                swaps = np.flatnonzero(
                    (bins != _UNASSIGNED)
                    & (load_deltas > 0)
                    & (load_deltas <= free_space[bins])
                )
                if len(swaps):
                    evicted_item = movable_items[swaps[load_deltas[swaps].argmax()]]
                    target_bin, packing[evicted_item] = (
                        packing[evicted_item],
                        _UNASSIGNED,
                    )
                    free_space[target_bin] += self.lengths[evicted_item]
                    heapq.heappush(
                        unassigned_heap, (-self.lengths[evicted_item], evicted_item)
                    )
            packing[item] = target_bin
            free_space[target_bin] -= length
        return (np.cumsum(free_space < self.capacity) - 1)[packing]


def _same_bin_mask(packing: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return a mask of all items in the same bin as any of ``items``."""
    is_selected_bin = np.zeros(packing.max() + 1, bool)
    is_selected_bin[packing[items]] = True
    return is_selected_bin[packing]
