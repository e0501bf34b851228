"""Test sequence packing: genetic operators and the round trip between documents and sequences."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.kernels.grouping import Island
from dinescope.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from dinescope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_document_rows

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def generate_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate triplets of lengths that sum to 100, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(38, 49, n_bins)
    second = rng.integers(25, 28, n_bins)
    return np.concatenate([first, second, 100 - first - second])


def test_offspring_assign_each_item_once_within_bin_capacity():
    island = Island(generate_triplet_lengths(20), 100, np.random.default_rng(0))
    receiver, donor = island.founders(2)
    for _ in range(200):
        receiver, donor = donor, island.mutate(island.crossover(receiver, donor))
        bin_loads = np.bincount(donor, island.lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 100


def test_best_fit_selects_tightest_bin():
    island = Island(np.array([5, 7, 3, 9]), 10, np.random.default_rng(0))
    assert island.best_fit(np.array([2, 6, -1, -1]), jitter=0).tolist() == [0, 1, 1, 2]


def test_island_model_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(40)
    greedy_bin_count = (
        Island(lengths, 100, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    pieces_df = create_local_dataframe(
        spark, [(n, 0, size) for n, size in enumerate(lengths.tolist())], PIECE_SCHEMA
    )
    packed_df = pack_pieces(pieces_df, 100, EvolutionConfig(births=200))
    assert (
        40
        <= packed_df.select("sequence_id").distinct().count()
        <= 41
        < greedy_bin_count
    )
    assert_same_rows(
        pack_pieces(pieces_df.repartition(3), 100, EvolutionConfig(births=200)),
        packed_df,
    )


def test_packing_round_trip_preserves_all_documents(spark, byte_bpe):
    rows = [
        *generate_document_rows(40, words=30),
        *edge_case_rows(),
        (50, " a" * 127, None, None),
    ]
    pieces_df = tokenize_and_split(documents(spark, rows), byte_bpe.path, 128, end_id=0)
    name_collision_df = pieces_df.withColumns(
        {name: F.lit("extra") for name in ("offset", "item", "row")}
    )
    packed_df = pack_pieces(
        name_collision_df, 128, EvolutionConfig(pool_size=200, islands=2, epochs=2)
    )

    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.uint32([*byte_bpe.ids(text), 0])
        spans = pairwise(
            [0, *range((len(token_ids) - 1) % 128 + 1, len(token_ids) + 1, 128)]
        )
        expected += [
            (doc_id, n, a, b - a, token_ids[a:b].tobytes())
            for n, (a, b) in enumerate(spans)
        ]
    assert_same_rows(packed_df.select(pieces_df.columns), expected)

    unpacked = Counter()
    for _, token_ids, doc_ids, offsets in assemble_sequences(packed_df).collect():
        assert offsets[0] == 0 and len(token_ids) <= 4 * 128
        for doc_id, (start, end) in zip(
            doc_ids, pairwise([*offsets, 128]), strict=True
        ):
            unpacked[doc_id, token_ids[4 * start : 4 * end]] += 1
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


def test_empty_input_returns_no_sequences(spark, byte_bpe):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), byte_bpe.path, 8, 0), 8
        ).count()
        == 0
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(SetupError, match="3 pieces"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, n) for n in (None, 0, 8, 9)], PIECE_SCHEMA
            ),
            8,
        )
