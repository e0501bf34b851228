"""K-means that shares each pass over the data across multiple starts and values of k.

MLlib fits one start of one k at a time, so ten starts for nine values of k would scan the data
thousands of times. Here every pass, in both seeding and Lloyd's iterations, scans the points once
and updates all the starts that have not converged yet.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.operators.geometry import to_lists
from dinescope.operators.lloyd import Batch, SampleRequest, KMeansRun, run_lloyd
from dinescope.operators.moments import Scaler
from dinescope.operators.ordering import top_n_per_group
from dinescope.sources.scratch import checkpoint, scratch_space

log = logging.getLogger(__name__)

DEFAULT_STARTS = 10
DEFAULT_SEED = 42
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clustering:
    """A k-means result in which each point is assigned to the nearest of `centres`.

    `means`, `sizes` and `inertia` are exact for that assignment. `unconverged` counts the starts
    that reached the iteration limit without converging.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float
    unconverged: int = 0

    @classmethod
    def from_totals(cls, centres: np.ndarray, totals: np.ndarray) -> "Clustering":
        """Build a clustering from `compute_cluster_totals` of all points, largest cluster first."""
        sizes = totals[:, 0]
        means = totals[:, 2:] / totals[:, :1]
        inertia = totals[:, 1].sum() - sizes @ ((means - centres) ** 2).sum(axis=1)
        size_order = np.lexsort((*means.round(9).T, -sizes))
        return cls(centres, means, sizes, round(abs(float(inertia)), 18)).renumbered(
            size_order
        )

    def renumbered(self, order: Sequence[int]) -> "Clustering":
        """Return a copy with the clusters in the given order."""
        centres = self.centres[order]
        means = self.means[order]
        sizes = self.sizes[order]
        return replace(self, centres=centres, means=means, sizes=sizes)


EMPTY_CLUSTERING = Clustering(np.empty((0, 0)), np.empty((0, 0)), np.empty(0), 0.0)


def fit_kmeans(
    rows: DataFrame,
    scaler: Scaler,
    cluster_counts: Sequence[int],
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
    max_passes: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Fit k-means on the scaled rows and return the lowest-inertia clustering for each k.

    Clusters are ordered by descending size and never empty, so fewer than k distinct points yield
    fewer than k clusters. The result is independent of row order and partitioning.
    Starts that have not converged after `max_passes` are counted in the result and logged.
    """
    if min(starts, max_passes, *cluster_counts) < 1 or seed < 0:
        raise SetupError(
            "k-means needs at least one start, pass and cluster, and a seed from 0"
        )
    with scratch_space(rows.sparkSession):
        point_hash = F.xxhash64(*scaler.features).alias("key")
        points = checkpoint(
            rows.groupBy(*scaler.features)
            .agg(F.count("*").cast("double").alias("weight"))
            .select(scaler.vector().alias("vector"), "weight", point_hash)
        )
        runs = []
        if cluster_counts and not points.isEmpty():
            runs = _run_distributed(
                points, list(cluster_counts), starts, seed, max_passes
            )
    return {
        k: _select_best_clustering([run for run in runs if run.k == k])
        for k in cluster_counts
    }


def with_cluster(
    points: DataFrame, centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add `cluster` (the centre nearest to `vector`) and the `distance` to that cluster's mean."""
    if not len(centres):
        return points.limit(0).withColumns(
            {"cluster": F.lit(0), "distance": F.lit(0.0)}
        )
    sq_distances = _squared_distances(centres)
    cluster = (F.array_position(sq_distances, F.array_min(sq_distances)) - 1).cast(
        "int"
    )
    distance = F.sqrt(_squared_distances(means)[F.col("cluster")])
    return points.withColumn("cluster", cluster).withColumn("distance", distance)


def _squared_distances(centres: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(vector[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centre)
        )
        for centre in centres.tolist()
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _select_best_clustering(runs: list[KMeansRun]) -> Clustering:
    unconverged = sum(not run.converged for run in runs)
    if unconverged:
        log.warning(
            "k = %d: %d of %d starts did not converge",
            runs[0].k,
            unconverged,
            len(runs),
        )
    sorted_runs = sorted(runs, key=lambda run: run.start)
    clusterings = (
        Clustering.from_totals(run.centres, run.totals) for run in sorted_runs
    )
    best = min(
        clusterings, key=lambda clustering: clustering.inertia, default=EMPTY_CLUSTERING
    )
    return replace(best, unconverged=unconverged)


def _run_distributed(
    points: DataFrame,
    cluster_counts: list[int],
    starts: int,
    seed: int,
    max_passes: int,
) -> list[KMeansRun]:
    return run_lloyd(
        _DistributedPoints(points), cluster_counts, range(starts), seed, max_passes
    )


@dataclass(frozen=True)
class _DistributedPoints:
    """DataFrame-backed `Points`. Each pass collects a few rows per start, at any input size."""

    points: DataFrame

    def totals(self, centre_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = sum(
                np.vstack(Batch.of(batch).totals(centre_sets)) for batch in batches
            )
            if np.ndim(totals):
                yield pa.record_batch(
                    {"slot": np.arange(len(totals)), "totals": to_lists(totals)}
                )

        sum_exprs = ", ".join(
            f"sum(totals[{index}])" for index in range(centre_sets[0].shape[1] + 2)
        )
        merged = (
            self.points.mapInArrow(
                aggregate_partition, "slot bigint, totals array<double>"
            )
            .groupBy("slot")
            .agg(F.expr(f"array({sum_exprs})"))
        )
        stacked = np.array([totals for _, totals in sorted(merged.collect())])
        return np.split(
            stacked, np.cumsum([len(centres) for centres in centre_sets])[:-1]
        )

    def draw(self, requests: Sequence[SampleRequest]) -> list[np.ndarray]:
        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                samples = Batch.of(batch).draw(requests)
                request_ids = np.repeat(
                    np.arange(len(samples)), [len(rows) for rows in samples]
                )
                yield pa.record_batch(
                    {"request": request_ids, "drawn": to_lists(np.vstack(samples))}
                )

        candidates = self.points.mapInArrow(
            sample_partition, "request bigint, drawn array<double>"
        )
        max_count = max(request.count for request in requests)
        sampled_rows = sorted(
            top_n_per_group(candidates, ["request"], ["drawn"], max_count).collect()
        )
        return [
            np.array(
                [row.drawn for row in sampled_rows if row.request == request_id][
                    : request.count
                ]
            )
            for request_id, request in enumerate(requests)
        ]
