"""MinHash signatures, b-bit sketches (Li and König, WWW 2010), and exact Jaccard comparison."""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from dinescope.llm.kernels.hashing import mix64
from dinescope.llm.kernels.runs import run_offsets, run_indices

SIGNATURE_LENGTH = 128
# Bits stored per MinHash value in a sketch, laid out as bit planes of 64-bit words.
SKETCH_BITS = 4
WORDS_PER_BIT_PLANE = SIGNATURE_LENGTH // 64

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 2048
_SKETCH_BATCH_SIZE = 64


def minhash_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one MinHash signature per set of 64-bit keys. Empty sets get all zeros."""
    sizes = np.array([len(keys) for keys in sets])
    keys = np.concatenate(sets).astype(np.uint32)
    starts = run_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(sets), SIGNATURE_LENGTH), np.uint32)
    min_hashes = [
        np.minimum.reduceat(keys * multiplier, starts) for multiplier in _MULTIPLIERS
    ]
    signatures[sizes > 0] = np.column_stack(min_hashes)
    return signatures


def build_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress each signature into a row of `SKETCH_BITS` x `WORDS_PER_BIT_PLANE` words."""
    hashed = mix64(signatures.astype(np.uint64)).astype(np.uint8)
    planes = [np.packbits(hashed >> bit & 1, axis=1) for bit in range(SKETCH_BITS)]
    return np.hstack(planes).view(np.int64)


def sketch_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the number of differing b-bit hash values for every pair of sketches."""
    planes = np.ascontiguousarray(sketches.view(np.uint64).T).reshape(
        SKETCH_BITS, WORDS_PER_BIT_PLANE, 1, -1
    )
    distances = np.empty((len(sketches), len(sketches)), np.uint8)
    for start in range(0, len(sketches), _SKETCH_BATCH_SIZE):
        batch = slice(start, start + _SKETCH_BATCH_SIZE)
        mismatches = np.bitwise_or.reduce(planes[..., batch].swapaxes(2, 3) ^ planes)
        np.bitwise_count(mismatches).sum(axis=0, out=distances[batch])
    return distances


def subtree_leaves(
    sketches: np.ndarray, similarity: float, leaf_size: int, depth: int, node_id: int
) -> Iterator[np.ndarray]:
    """Recursively split a node's sketches on sampled hash values and yield each leaf's row indices.

    Splitting stops after `depth` levels, so a leaf may exceed `leaf_size`.
    """
    if len(sketches) <= leaf_size or not depth:
        yield np.arange(len(sketches))
        return
    rng, (frac_part, int_part) = np.random.default_rng(abs(node_id)), math.modf(
        1 / similarity
    )
    for position in rng.integers(
        SIGNATURE_LENGTH, size=int(int_part) + (rng.random() < frac_part)
    ):
        bits = sketches[:, position // 64 :: WORDS_PER_BIT_PLANE] >> position % 64 & 1
        hashes = bits @ (1 << np.arange(SKETCH_BITS))
        for hash_value in np.flatnonzero(np.bincount(hashes) > 1):
            members = np.flatnonzero(hashes == hash_value)
            child = int(rng.integers(2**63))
            for leaf in subtree_leaves(
                sketches[members], similarity, leaf_size, depth - 1, child
            ):
                yield members[leaf]


def expected_distance(similarity: float) -> float:
    return SIGNATURE_LENGTH * (1 - similarity) * (1 - 2.0**-SKETCH_BITS)


def distance_threshold(similarity: float, false_negative_rate: float) -> int:
    """Return the sketch distance cutoff that bounds the false-negative rate at `similarity`."""
    pmf = _binomial_pmf(expected_distance(similarity) / SIGNATURE_LENGTH)
    return int(np.searchsorted(np.cumsum(pmf), 1 - false_negative_rate))


def trees_needed(similarity: float, recall: float, depth: int) -> int:
    """Return the number of trees needed to reach `recall` for pairs at the given similarity.

    A pair is found if it shares a node at `depth`. Each node splits on 1 / similarity hash values
    on average, so the nodes a pair shares form a branching process. Its extinction probability is
    averaged over the number of hash values the pair has in common.
    """
    frac_part, int_part = math.modf(1 / similarity)
    p_match = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
    p_miss = np.zeros(SIGNATURE_LENGTH + 1)
    for _ in range(depth):
        p_branch_miss = 1 - p_match + p_match * p_miss
        p_miss = p_branch_miss**int_part * (1 - frac_part + frac_part * p_branch_miss)
    pmf, num_trees = _binomial_pmf(similarity), 1
    while pmf @ p_miss**num_trees > 1 - recall:
        num_trees += 1
    return num_trees


def similar_pairs(
    keys: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return a mask of the set pairs with Jaccard similarity of at least `threshold_pct` percent.

    Intersection sizes are the product of the shared keys' incidence matrix and its transpose.
    """
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    set_ids = run_indices(sizes)[sort_idx]
    is_duplicate = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    key_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, key_ids.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(key_ids, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), key_ids[batch][-1] + 1 - start), np.float32)
        incidence[set_ids[batch], key_ids[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return 100 * intersections >= threshold_pct * (
        np.add.outer(sizes, sizes) - intersections
    )


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component.

    `adjacency` must be symmetric with an all-true diagonal.
    """
    labels = np.arange(len(adjacency))
    for node in np.flatnonzero(adjacency.sum(axis=1) > 1):
        frontier = [node] if labels[node] == node else []
        while len(frontier):
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (labels != node)
            )
            labels[frontier] = node
    return labels


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for `SIGNATURE_LENGTH` trials with success probability `p`."""
    successes = np.arange(SIGNATURE_LENGTH + 1)
    coefficients = np.array([math.comb(SIGNATURE_LENGTH, k) for k in successes], float)
    return coefficients * p**successes * (1 - p) ** (SIGNATURE_LENGTH - successes)
