"""k-means|| seeding (Bahmani et al., VLDB 2012) and Lloyd's iterations, for many starts at once.

The algorithm accesses the data only through the two methods of the `Points` protocol, each of which
performs a full scan.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from dinescope.operators.geometry import (
    compute_cluster_totals,
    squared_distances,
    to_matrix,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence threshold on the total squared shift of a start's centres, in scaled units.
TOLERANCE = 1e-4

_SEEDING_ROUNDS = 5
_MIN_SAMPLES_PER_ROUND = 20


class SampleRequest(NamedTuple):
    """A request to sample `count` points by weight times squared distance to the nearest centre."""

    centres: np.ndarray
    count: int
    seed: tuple[int, ...]


class KMeansRun(NamedTuple):
    """The final state of one start for one k: its centres and `compute_cluster_totals` output."""

    k: int
    start: int
    converged: bool
    centres: np.ndarray
    totals: np.ndarray


class Points(Protocol):
    def totals(self, centre_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the `compute_cluster_totals` output for each set of centres."""

    def draw(self, requests: Sequence[SampleRequest]) -> list[np.ndarray]:
        """Sample the points with the lowest random scores for each request.

        Each returned row holds a score followed by the point's coordinates.
        """


@dataclass(frozen=True)
class Batch:
    """Distinct, weighted points in one task. Sampling scores derive from the hashes in `keys`."""

    vectors: np.ndarray
    weights: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "Batch":
        keys = batch["key"].to_numpy().view(np.uint64)
        return cls(
            np.asfortranarray(to_matrix(batch["vector"])),
            batch["weight"].to_numpy(),
            keys,
        )

    def totals(self, centre_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [
            compute_cluster_totals(self.vectors, self.weights, centres)
            for centres in centre_sets
        ]

    def draw(self, requests: Sequence[SampleRequest]) -> list[np.ndarray]:
        return [self._draw(*request) for request in requests]

    def _draw(
        self, centres: np.ndarray, count: int, seed: tuple[int, ...]
    ) -> np.ndarray:
        sq_distances = (
            squared_distances(centres, self.vectors).min(axis=0) if len(centres) else 1
        )
        sampling_weights = self.weights * sq_distances
        eligible = np.flatnonzero(sampling_weights)
        multiplier = np.random.default_rng(seed).integers(2**64, dtype=np.uint64) | 1
        uniform = ((self.keys[eligible] * multiplier >> 11) + 1) / 2.0**53
        scores = -np.log(uniform) / sampling_weights[eligible]
        selected = np.argsort(scores)[:count]
        return np.column_stack([scores[selected], self.vectors[eligible[selected]]])


def run_lloyd(
    points: Points,
    cluster_counts: Sequence[int],
    starts: Sequence[int],
    seed: int,
    max_passes: int,
) -> list[KMeansRun]:
    """Iterate every start for every k in shared passes, until convergence or `max_passes`.

    Empty clusters are reseeded with a centre sampled from all points.
    """
    active_centres = _seed(points, cluster_counts, starts, seed)
    runs = {}
    for iteration in range(max_passes):
        if not active_centres:
            break
        updated_centres, reseed_requests = {}, {}
        for key, totals in zip(
            active_centres, points.totals(list(active_centres.values())), strict=True
        ):
            non_empty = totals[:, 0] > 0
            centres = active_centres[key][non_empty]
            totals = totals[non_empty]
            means = totals[:, 2:] / totals[:, :1]
            converged = bool(
                non_empty.all() and ((means - centres) ** 2).sum() <= TOLERANCE
            )
            runs[key] = KMeansRun(*key, converged, centres, totals)
            if not non_empty.all():
                reseed_requests[key] = SampleRequest(
                    means, len(non_empty) - len(means), (seed, *key, iteration)
                )
            elif not converged:
                updated_centres[key] = means
        active_centres = updated_centres | _add_sampled_centres(points, reseed_requests)
    return list(runs.values())


def _add_sampled_centres(points: Points, requests: dict) -> dict:
    """Return each request's centres with its sampled points appended."""
    samples = points.draw(list(requests.values())) if requests else []
    return {
        key: np.array([*request.centres, *(row[1:] for row in rows)])
        for (key, request), rows in zip(requests.items(), samples, strict=True)
    }


def _seed(
    points: Points, cluster_counts: Sequence[int], starts: Sequence[int], seed: int
) -> dict[tuple[int, int], np.ndarray]:
    """Sample candidates per start, weight them by cluster size, and pick k initial centres."""
    samples_per_round = max(_MIN_SAMPLES_PER_ROUND, 2 * max(cluster_counts))
    candidates = dict.fromkeys(starts, np.empty(0))
    for round_idx, count in enumerate([1, *[samples_per_round] * _SEEDING_ROUNDS]):
        requests = {
            s: SampleRequest(centres, count, (seed, s, round_idx))
            for s, centres in candidates.items()
        }
        candidates = _add_sampled_centres(points, requests)
    weighted_candidates = zip(
        candidates.items(), points.totals(list(candidates.values())), strict=True
    )
    return {
        (k, start): _pick_centres(
            centres, totals[:, 0], k, np.random.default_rng([seed, k, start])
        )
        for (start, centres), totals in weighted_candidates
        for k in cluster_counts
    }


def _pick_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to k centres from the candidates using greedy k-means++."""
    selected = [rng.choice(len(candidates), p=weights / weights.sum())]
    cost = weights * squared_distances(candidates[selected], candidates)[0]
    while len(selected) < k and cost.any():
        trials = rng.choice(
            len(candidates), size=2 + int(np.log(k)), p=cost / cost.sum()
        )
        trial_costs = np.minimum(
            cost, weights * squared_distances(candidates[trials], candidates)
        )
        best = trial_costs.sum(axis=1).argmin()
        selected.append(trials[best])
        cost = trial_costs[best]
    return candidates[selected]
