"""Exact k-nearest-neighbour search without a cross join.

Points are partitioned into the Voronoi cells of a few pivots (Lu, Shen, Chen and Ooi, VLDB 2012).
A point's neighbours within its own cell give an upper bound on its search radius, and the point is
then replicated only to the cells that may intersect that radius.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.operators.geometry import (
    row_slices,
    squared_distances,
    to_lists,
    to_matrix,
)
from dinescope.operators.joins import lookup_join
from dinescope.operators.ordering import top_n_per_group
from dinescope.sources.scratch import materialize

# Distances equal to this many decimal places are ties, which are broken by key.
TIE_DECIMAL_PLACES = 9
MAX_PIVOTS = 65_536

_DISTANCE_TOLERANCE = 2 * 10.0**-TIE_DECIMAL_PLACES


def find_nearest_neighbours(
    points: DataFrame, keys: Sequence[str], k: int, cell_size: int = 256
) -> DataFrame:
    """Find each point's k nearest neighbours by `vector`, excluding the point itself.

    Return the keys, `position`, `neighbour` (a struct of the neighbour's keys) and `distance`.
    Vectors are deduplicated before the search, so identical points add no search cost.
    """
    keyed_vectors = points.select(
        F.struct(*keys).alias("neighbour"), F.col("vector").alias("other")
    )
    # Keep k + 1 rows to allow for the self-match, which is filtered out later.
    eligible = top_n_per_group(keyed_vectors, ["other"], ["neighbour"], k + 1).drop(
        "position"
    )
    sort_cols = [F.round("distance", TIE_DECIMAL_PLACES), "neighbour"]
    pairs = _find_nearest_vectors(
        points.select("vector").distinct(), k, cell_size
    ).join(eligible, "other")
    candidates = top_n_per_group(pairs, ["vector"], sort_cols, k + 1)
    candidates = materialize(candidates.select("vector", "neighbour", "distance"))
    neighbours = lookup_join(points, candidates, "vector").filter(
        F.struct(*keys) != F.col("neighbour")
    )
    ranked = top_n_per_group(neighbours, keys, sort_cols, k)
    return ranked.select(*keys, "position", "neighbour", "distance")


def _find_nearest_vectors(vectors: DataFrame, k: int, cell_size: int) -> DataFrame:
    """Pair each distinct `vector` with itself and its k nearest `other` vectors, including ties."""
    count = vectors.count()
    num_cells = min(math.ceil(count / max(cell_size, math.sqrt(count))), MAX_PIVOTS)
    pivot_rows = vectors.orderBy(F.xxhash64("vector")).limit(num_cells).collect()
    pivots = np.array([row.vector for row in pivot_rows])

    def compute_radii(distances: np.ndarray) -> np.ndarray:
        if distances.shape[1] <= k:
            return np.full((len(distances), 1), np.finfo(np.float32).max, dtype=float)
        return np.partition(distances, k, axis=1)[:, [k]] + _DISTANCE_TOLERANCE

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(len(batch), num_cells):
                cell_ids = squared_distances(
                    to_matrix(batch[rows]["vector"]), pivots
                ).argmin(axis=1)
                yield batch[rows].append_column("cell", pa.array(cell_ids))

    def build_probes(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        cell_id = key[0].as_py()
        matrix = to_matrix(members["vector"])
        probes = []
        pivot_distances = np.sqrt(squared_distances(pivots[[cell_id]], pivots))
        for rows in row_slices(len(matrix), max(len(matrix), num_cells)):
            radii = compute_radii(np.sqrt(squared_distances(matrix[rows], matrix)))
            sq_distances = squared_distances(matrix[rows], pivots)
            # Prune a cell if the bisector of its pivot and this cell's pivot is beyond the radius.
            point_idx, cell_idx = np.nonzero(
                sq_distances - sq_distances[:, [cell_id]] <= 2 * pivot_distances * radii
            )
            queries = to_lists(matrix[rows][point_idx])
            probes.append(
                pa.table(
                    {"probe": queries, "radius": radii[point_idx, 0], "visit": cell_idx}
                )
            )
        return pa.concat_tables(probes)

    def search_cell(probes: pa.Table, members: pa.Table) -> pa.Table:
        queries = to_matrix(probes["probe"])
        matrix = to_matrix(members["other"])
        matches = []
        for rows in row_slices(len(queries), len(matrix)):
            distances = np.sqrt(squared_distances(queries[rows], matrix))
            radii = np.minimum(
                compute_radii(distances), probes["radius"].to_numpy()[rows, None]
            )
            query_idx, match_idx = np.nonzero(distances <= radii)
            pairs = {
                "vector": to_lists(queries[rows][query_idx]),
                "other": to_lists(matrix[match_idx]),
            }
            matches.append(
                pa.table({**pairs, "distance": distances[query_idx, match_idx]})
            )
        return pa.concat_tables(matches)

    cell_assignments = vectors.mapInArrow(
        assign_cells, "vector array<double>, cell bigint"
    )
    return (
        cell_assignments.groupBy("cell")
        .applyInArrow(build_probes, "probe array<double>, radius double, visit bigint")
        .groupBy("visit")
        .cogroup(cell_assignments.toDF("other", "home").groupBy("home"))
        .applyInArrow(
            search_cell, "vector array<double>, other array<double>, distance double"
        )
    )
