"""One island of a grouping genetic algorithm for bin packing (Falkenauer, J. Heuristics 1996).

A packing is an array that maps each item to a bin index. Bin indices are contiguous from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_BIN_BITS = 32

_MAX_INJECTED_BINS = 12
_MAX_DISSOLVED_BINS = 4
# Sigma of the log-normal noise applied to item lengths to randomize the best-fit order.
_JITTER = 0.15


@dataclass
class Island:
    """Genetic operators for evolving packings of one set of items."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Seed the population with best-fit decreasing, plus randomized variants unless optimal."""
        unassigned = np.full(len(self.lengths), _UNASSIGNED)
        baseline = self.best_fit(unassigned, jitter=0)
        if self.is_optimal(baseline):
            return [baseline]
        return [
            baseline,
            *(self.best_fit(unassigned, _JITTER) for _ in range(count - 1)),
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return up to `size` packings, lowest cost first."""
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(num_offspring):
            ranked = sorted(population)[:size]
            population = {cost: population[cost] for cost in ranked}
            if self.is_optimal(population[ranked[0]]):
                break
            i, j, donor_rank = self.random.integers(len(ranked), size=3)
            child = self.crossover(
                population[ranked[min(i, j)]], population[ranked[donor_rank]]
            )
            if self.random.random() < 0.5:
                child = self.mutate(child)
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer fuller bins, since they leave another nearly empty."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check whether the bin count reaches its lower bound.

        The bound comes from the total length or the number of items longer than half a bin.
        """
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        return packing.max() < max(
            min_bins, np.count_nonzero(2 * self.lengths > self.capacity)
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins into the receiver and repack displaced items with best fit.

        Sampling favors fuller donor bins and those whose items are poorly packed in the receiver.
        Receiver bins that would duplicate an injected item are removed.
        """
        fill_ratio = self._loads(donor) / self.capacity
        receiver_slack = np.bincount(
            donor, (self.capacity - self._loads(receiver))[receiver]
        )
        is_injected = self._draw(
            fill_ratio**8 * (receiver_slack + 1), _MAX_INJECTED_BINS
        )[donor]

        has_duplicate = np.zeros(receiver.max() + 1, bool)
        has_duplicate[receiver[is_injected]] = True
        child = np.where(has_duplicate[receiver], _UNASSIGNED, receiver)
        child[is_injected] = len(has_duplicate) + donor[is_injected]
        return self.best_fit(child, jitter=0)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favoring emptier ones, and repack their items with best fit."""
        is_removed = self._draw(
            self.capacity - self._loads(packing) + 0.1, _MAX_DISSOLVED_BINS
        )
        return self.best_fit(
            np.where(is_removed[packing], _UNASSIGNED, packing), _JITTER
        )

    def best_fit(self, partial: np.ndarray, jitter: float) -> np.ndarray:
        """Put each unassigned item, longest first, in the tightest bin that fits or a new bin."""
        unassigned = np.flatnonzero(partial == _UNASSIGNED)
        noisy_lengths = self.lengths[unassigned] * self.random.lognormal(
            0, jitter, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        min_length = int(self.lengths[unassigned].min(initial=self.capacity))

        loads = self._loads(partial + 1)[1:]
        packing = np.append(np.cumsum(loads > 0) - 1, _UNASSIGNED)[partial]
        free_space = self.capacity - loads[loads > 0]
        open_bins = np.flatnonzero(free_space >= min_length)
        # Pack free space in the bits above the bin index so a binary search finds the best fit.
        entries = np.sort(free_space[open_bins] << _BIN_BITS | open_bins).tolist()
        num_bins, assignments = len(free_space), []
        for required in (self.lengths[unassigned] << _BIN_BITS).tolist():
            best_idx = bisect_left(entries, required)
            if best_idx < len(entries):
                entry = entries.pop(best_idx) - required
            else:
                entry = (self.capacity << _BIN_BITS | num_bins) - required
                num_bins = num_bins + 1
            assignments.append(entry)
            if entry >> _BIN_BITS >= min_length:
                insort(entries, entry)
        packing[unassigned] = np.array(assignments, np.int64) & (1 << _BIN_BITS) - 1
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of 1 to `max_bins` bins, sampled by weight without replacement."""
        count = self.random.integers(min(max_bins, len(weights))) + 1
        sort_keys = self.random.exponential(size=len(weights)) / weights
        return sort_keys <= np.partition(sort_keys, count - 1)[count - 1]
