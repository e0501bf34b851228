"""NumPy helpers that run inside tasks, on one bounded batch of points at a time."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_DISTANCES_PER_BATCH = 4_000_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_slices(rows: int, columns: int) -> list[slice]:
    """Split the rows of a distance matrix into slices that fit in a few dozen megabytes."""
    step = max(1, _MAX_DISTANCES_PER_BATCH // max(columns, 1))
    return [slice(start, start + step) for start in range(0, rows, step)]


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances.

    Uses differences rather than dot products so that identical points have a distance of exactly 0.
    """
    result = np.zeros((len(points), len(other_points)))
    for coords, other_coords in zip(points.T, other_points.T, strict=True):
        result += np.subtract.outer(coords, other_coords) ** 2
    return result


def compute_cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Assign points to their nearest centre and return one row of totals per centre.

    Each row holds the total weight, then the weighted sums of squared distances and coordinates.
    """
    distances = squared_distances(points, centres)
    labels = distances.argmin(axis=1)
    terms = [np.ones(len(points)), distances[np.arange(len(points)), labels], *points.T]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )
