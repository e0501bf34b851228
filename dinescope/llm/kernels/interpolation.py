"""Numerical kernels for deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of orders 1 to n. The weights depend on the token's bucket, which is determined by the length of its
longest context seen in training and the log2 bin of that context's count.
"""

from collections.abc import Sequence

import numpy as np

from dinescope.llm.kernels.hashing import lag_within_runs

BUCKETS_PER_ORDER = 64

# Held-out tokens are grouped by the log2 bin of each estimate relative to the token's highest one.
# Estimates more than this many powers of two below the highest share a single bin.
_OCTAVES = 12
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000


def component_probabilities(
    counts: Sequence[np.ndarray],
    lengths: np.ndarray,
    num_docs: int,
    num_tokens: int,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and a component-by-token probability matrix.

    `counts` holds, per order, the training count of the n-gram ending at each token. The last three
    arguments describe the training corpus. Every word and start token is followed by another token,
    so a context's count equals that of the shorter n-gram ending one token earlier.
    """
    components = np.empty((len(counts) + 1, len(counts[0])))
    components[0] = 1 / (vocab_size + 1)
    components[1] = counts[0] / max(num_tokens, 1)
    buckets = np.full(len(counts[0]), BUCKETS_PER_ORDER * (num_tokens > 0), np.int32)
    for order in range(2, len(counts) + 1):
        ctx_count = lag_within_runs(counts[order - 2], lengths, num_docs)
        components[order] = counts[order - 1] / np.maximum(ctx_count, 1)
        np.copyto(
            buckets,
            order * BUCKETS_PER_ORDER + np.frexp(ctx_count)[1],
            where=ctx_count > 0,
        )
    return buckets, components


def uniform_weights(order: int) -> np.ndarray:
    """Return per-bucket weights that are uniform over the components whose context was seen."""
    max_order = np.arange((order + 1) * BUCKETS_PER_ORDER) // BUCKETS_PER_ORDER
    is_active = np.arange(order + 1) <= max_order[:, None]
    return is_active / is_active.sum(axis=1, keepdims=True)


def held_out_counts(
    buckets: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate tokens by bucket and by the quantized pattern of ratios between their estimates.

    Expectation-maximization depends only on those ratios. Returns the buckets, the patterns, and a
    matrix with each group's token count followed by the sums of its relative estimates.
    """
    ratios = components / components.max(axis=0)
    keys = buckets.astype(np.int64)
    for row in ratios:
        keys = keys * (_OCTAVES + 1) + 1 - np.frexp(np.maximum(row, 2.0**-_OCTAVES))[1]
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    sums = [np.bincount(group_ids), *(np.bincount(group_ids, row) for row in ratios)]
    return *np.divmod(unique_keys, (_OCTAVES + 1) ** len(ratios)), np.column_stack(sums)


def fit_weights(
    token_counts: np.ndarray, ratios: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit one bucket's weights with EM, given each pattern's count and mean relative estimates.

    `prior` initializes the weights and adds a pseudocount of one token, which keeps the weight of
    every active component positive.
    """
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * ((token_counts / (ratios @ weights)) @ ratios) + prior
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            return weights
    raise ArithmeticError("the mixture weights did not converge")


def mixture_probabilities(
    buckets: np.ndarray, components: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each token's interpolated probability using its bucket's weights."""
    return sum(
        column[buckets] * row for column, row in zip(weights.T, components, strict=True)
    )
