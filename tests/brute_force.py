"""Brute-force reference implementations for checking the library's results on small inputs."""

import numpy as np


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def standardize(matrix: np.ndarray) -> np.ndarray:
    return (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_inertia(points: np.ndarray, k: int, n_init: int = 40) -> float:
    """Return the lowest inertia of Lloyd's algorithm over `n_init` random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(40):
            centroids = cluster_means(
                points, pairwise_distances(points, centroids).argmin(axis=1)
            )
        inertias.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(inertias)


def silhouette_values(points: np.ndarray, labels: np.ndarray) -> list[float]:
    scores = []
    for distances, label in zip(
        pairwise_distances(points, points), labels, strict=True
    ):
        peer_count = (labels == label).sum() - 1
        intra_distance = distances[labels == label].sum() / max(peer_count, 1)
        inter_distance = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            float(
                (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            )
            if peer_count
            else 0.0
        )
    return scores
