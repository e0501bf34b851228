"""Test graph-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from dinescope.llm import nearest_neighbours
from dinescope.llm.kernels.small_world import EMPTY, Graph
from dinescope.llm.nearest_neighbours import build_index, search_index
from dinescope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def search_all(
    spark, rows: list[tuple], query_stride: int, k: int, **index_options
) -> list[tuple]:
    embeddings_df = create_local_dataframe(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS shard", "'y' AS score"
    )
    queries_df = embeddings_df.filter(f"vec_id % {query_stride} = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    index = build_index(embeddings_df, **index_options)
    return collect_tuples(search_index(index, queries_df, k, skip_own_id=True))


def brute_force_neighbours(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    expected = []
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        candidates = [
            (i, vector)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        ]
        top_k = sorted((-math.sumprod(query, vector), i) for i, vector in candidates)[
            :k
        ]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "a third nearly equal"])
def test_narrow_beam_reaches_90_percent_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3200, 24))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (3200, 1))
    if shape == "a third nearly equal":
        vectors[::3] = vectors[0] + vectors[::3] / 50
    queries, vectors = vectors[:200], vectors[200:]
    graph = Graph.build(vectors, 16, 100, rng)
    actual = graph.search(queries, beam=64)[:, :10]
    expected = np.argsort(-queries @ vectors.T, axis=1)[:, :10]

    assert (
        np.mean([len(set(a) & set(b)) for a, b in zip(actual, expected, strict=True)])
        >= 9
    )
    assert len(graph.layers) >= 3
    for adjacency in graph.layers:
        assert EMPTY <= adjacency.min() and adjacency.max() < len(adjacency)
        assert (adjacency != np.arange(len(adjacency))[:, None]).all()


def test_merged_shards_and_query_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "_QUERY_BLOCK", 40)
    vectors = np.random.default_rng(1).integers(-50, 50, size=(2400, 16)).astype(float)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = search_all(spark, rows, 20, 20, shard_size=800)
    expected = brute_force_neighbours(rows, 20, 20)
    assert len(actual) == len(expected)
    assert len(set(actual) & set(expected)) >= 0.99 * len(expected)


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [-1e30, 1e-30]),
    ]
    valid_rows += [(4, [1.0, 1.0, 1.0]), (5, [0.0, 0.0, -2.0]), (6, [7.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    assert_same_rows(
        search_all(spark, rows, 1, 20), brute_force_neighbours(valid_rows, 1, 20)
    )


def test_empty_input_returns_no_matches(spark):
    assert search_all(spark, [], 1, 5) == []
