"""Test the Chosen Path similarity join against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from dinescope.llm import chosen_path
from dinescope.llm.common.key_filter import bloom_prefilter
from dinescope.llm.exact_links import find_exact_links, find_isolated_members
from dinescope.llm.kernels import minwise
from dinescope.llm.near_duplicates import find_near_duplicates, deduplicate_by_group
from dinescope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    generate_document_rows,
    generate_text,
)
from tests.shuffling import counting_shuffles


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def connected_components(n_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def find_similar_pairs(
    sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def brute_force_near_duplicates(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    sets = [shingles(row[1], width) for row in rows]
    expected = []
    for row, shingle_set, component in zip(
        rows,
        sets,
        connected_components(len(rows), find_similar_pairs(sets, threshold_percent)),
    ):
        min_doc_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        expected.append((row[0], len(shingle_set), min_doc_id, row[0] == min_doc_id))
    return expected


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_document_rows(texts: list[str], start_id: int) -> list[tuple]:
    return [(doc_id, text, "aa", "s0") for doc_id, text in enumerate(texts, start_id)]


def make_set_summaries(spark, set_ids: list[bytes], ranks, signatures: np.ndarray):
    rows = zip(
        set_ids,
        ranks,
        signatures.tolist(),
        minwise.build_sketches(signatures).tolist(),
        strict=True,
    )
    schema = "set_id binary, rank bigint, signature array<int>, sketch array<bigint>, size bigint"
    return create_local_dataframe(spark, [(*row, 100) for row in rows], schema)


def test_duplicates_transitive_chains_and_edge_cases_match_brute_force(spark):
    rng, rows = Random(2), generate_document_rows(40, words=120) + edge_case_rows()
    near_duplicates = [
        apply_random_edits(row[1], rng.randint(1, 6), rng) for row in rows[:30]
    ]
    words = generate_text(rng, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 100, 5)]
    rows += make_document_rows(
        [
            *near_duplicates,
            *chain,
            rows[0][1].replace(" ", "\t").upper(),
            "one",
            "one two",
        ],
        100,
    )
    docs_df = documents(spark, rows)

    result_df = find_near_duplicates(docs_df, shingle_words=3, percent=85)
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )

    deduplicated_df = deduplicate_by_group(docs_df, result_df)
    assert deduplicated_df.columns == docs_df.columns
    retained_rows = {
        row for row, expected_row in zip(rows, expected, strict=True) if expected_row[3]
    }
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source"), retained_rows
    )


@pytest.mark.parametrize("leaves_per_task", [1, 16])
def test_groups_far_exceeding_leaf_size_match_brute_force(
    spark, monkeypatch, leaves_per_task
):
    monkeypatch.setattr(chosen_path, "_LEAVES_PER_TASK", leaves_per_task)
    rng = Random(3)
    template = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 30)
    template_variants = [
        apply_random_edits(template, rng.choice([1, 1, 1, 2, 3, 5]), rng)
        for _ in range(150)
    ]
    prefixed_texts = [shared_prefix + generate_text(rng, 60) for _ in range(60)]
    rows = make_document_rows(
        [
            *template_variants,
            *prefixed_texts,
            *(apply_random_edits(text, 1, rng) for text in prefixed_texts[:20]),
        ],
        0,
    )
    result_df = find_near_duplicates(documents(spark, rows), leaf_size=32)
    assert_same_rows(
        result_df.drop("row_key", "group"), brute_force_near_duplicates(rows, 5, 80)
    )


def test_labels_skewed_duplicate_group_without_broadcast(spark, as_if_large):
    unique_rows = generate_document_rows(20)
    duplicate_rows = make_document_rows([unique_rows[3][1]] * 6000, 100)
    result_df = find_near_duplicates(
        documents(spark, unique_rows + duplicate_rows, parts=4)
    )
    expected = [(row[0], row[0]) for row in unique_rows] + [
        (row[0], 3) for row in duplicate_rows
    ]
    assert_same_rows(result_df.select("doc_id", "component_id"), expected)


def test_tiled_comparison_preserves_components_in_sparse_group(spark, as_if_large):
    chains = [
        set(range(start, start + 100)) for start in range(0, 720, 8) if start % 120 < 80
    ]
    # Jaccard similarity to the first set is 92/108 with 8 unique shingles, but only 91/109 with 9.
    variants = [
        {*range(n_unique, 100), *range(1000 * n_unique, 1001 * n_unique)}
        for n_unique in range(5, 25)
    ]
    sets = chains + variants
    ranks = Random(4).sample(range(80), 80)
    member_rows = [(0, bytes([n]), rank, 100) for n, rank in enumerate(ranks)]
    shingle_rows = [
        (bytes([n]), np.uint64(sorted(keys)).tobytes()) for n, keys in enumerate(sets)
    ]
    input_dfs = (
        create_local_dataframe(
            spark, member_rows, "anchor bigint, set_id binary, rank bigint, size bigint"
        ),
        create_local_dataframe(spark, shingle_rows, "set_id binary, shingles binary"),
    )
    edges = [
        (a[0], b[0])
        for a, b in collect_tuples(
            find_exact_links(*input_dfs, percent=85, block_size=8)
        )
    ]
    assert connected_components(80, edges) == connected_components(
        80, find_similar_pairs(sets, 85)
    )
    assert sorted(
        row.set_id[0] for row in find_isolated_members(*input_dfs, 85).collect()
    ) == list(range(64, 80))


def test_bloom_prefilter_keeps_duplicate_and_null_keys(spark):
    rows = [(bytes([n]), n) for n in range(200)] + [
        (b"\x07", None),
        (None, 1),
        (b"", 2),
    ]
    df = create_local_dataframe(spark, rows, "set_id binary, value bigint")
    keys = [b"\x07", b"\x07", None, b"", b"absent"]
    keys_df = create_local_dataframe(spark, [(key,) for key in keys], "set_id binary")
    assert_same_rows(
        bloom_prefilter(df, keys_df, "set_id"), [r for r in rows if r[0] in keys]
    )
    assert bloom_prefilter(df, keys_df.limit(0), "set_id").count() == 0
    assert bloom_prefilter(df.limit(0), keys_df, "set_id").count() == 0


def test_deeper_levels_do_not_shuffle_signatures_of_resolved_sets(spark, as_if_large):
    signatures = np.random.default_rng(5).integers(
        2**31, size=(4000, minwise.SIGNATURE_LENGTH)
    )
    signatures[:40] = signatures[0]
    sets_df = make_set_summaries(
        spark, [n.to_bytes(2) for n in range(4000)], range(4000), signatures
    )
    with counting_shuffles(spark) as shuffle_metrics:
        groups_df = chosen_path.find_candidate_groups(
            sets_df, 1.0, recall=0.999, leaf_size=2, seed=0
        )
    members_df = groups_df.select("anchor", "set_id", "rank", "size")
    assert_same_rows(members_df, [(0, n.to_bytes(2), n, 100) for n in range(40)])
    assert shuffle_metrics.bytes < signatures.astype(np.int32).nbytes


def test_tree_splitting_does_not_shuffle_set_ids(spark):
    rng = np.random.default_rng(7)
    signatures = rng.integers(2**31, size=(500, minwise.SIGNATURE_LENGTH))
    signatures[1] = signatures[0]
    set_ids = [rng.bytes(1000) for _ in signatures]
    sets_df = make_set_summaries(spark, set_ids, range(500), signatures)
    with counting_shuffles(spark) as shuffle_metrics:
        groups_df = chosen_path.find_candidate_groups(
            sets_df, 1.0, recall=0.999, leaf_size=8, seed=0
        )
    assert_same_rows(
        groups_df.select("anchor", "set_id"), [(0, set_ids[0]), (0, set_ids[1])]
    )
    assert shuffle_metrics.bytes < sum(map(len, set_ids))


def test_rank_collision_does_not_drop_candidate_pairs(spark):
    signatures = (
        np.random.default_rng(8)
        .integers(2**31, size=(2, minwise.SIGNATURE_LENGTH))
        .repeat(2, axis=0)
    )
    sets_df = make_set_summaries(
        spark, [b"a", b"A", b"b", b"B"], [1, 5, 5, 9], signatures
    )
    groups_df = chosen_path.find_candidate_groups(
        sets_df, 0.8, recall=0.999, leaf_size=8, seed=0
    )
    expected_members = {(1, b"a"), (1, b"A"), (5, b"b"), (5, b"B")}
    assert expected_members <= set(collect_tuples(groups_df.select("anchor", "set_id")))


def test_second_pass_does_not_shuffle_shingles_of_small_groups(spark, as_if_large):
    keys = np.random.default_rng(6).integers(2**63, size=(400, 500)).astype(np.uint64)
    keys[9, :-1], keys[11, :-1] = keys[8, :-1], keys[10, :-1]
    member_rows = [(0 if n < 10 else n // 2, n.to_bytes(2), n, 500) for n in range(400)]
    shingle_rows = [
        (n.to_bytes(2), np.sort(set_keys).tobytes()) for n, set_keys in enumerate(keys)
    ]
    input_dfs = (
        create_local_dataframe(
            spark, member_rows, "anchor bigint, set_id binary, rank bigint, size bigint"
        ),
        create_local_dataframe(spark, shingle_rows, "set_id binary, shingles binary"),
    )
    with counting_shuffles(spark) as shuffle_metrics:
        edges = collect_tuples(find_exact_links(*input_dfs, percent=85, block_size=8))
    assert {(int.from_bytes(a), int.from_bytes(b)) for a, b in edges} == {
        (9, 8),
        (11, 10),
    }
    # The first pass shuffles every set twice: to join it to its tile assignments, then to group by tile.
    assert shuffle_metrics.bytes < 2.5 * keys.nbytes


def test_similarity_threshold_is_inclusive():
    keys = np.concatenate([np.arange(100), np.arange(85), np.arange(16, 100)]).astype(
        np.uint64
    )
    is_similar = minwise.similar_pairs(keys, np.array([100, 85, 84]), 85)
    assert is_similar[0].tolist() == [True, True, False]


def test_sketch_distance_reflects_jaccard_similarity():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**63, size=(400, 200)).astype(np.uint64)
    sketch_pairs = [
        minwise.build_sketches(minwise.minhash_signatures([row, row[:170]]))
        for row in keys
    ]
    distances = [minwise.sketch_distances(pair)[0, 1] for pair in sketch_pairs]
    assert np.mean(distances) == pytest.approx(
        minwise.expected_distance(0.85), rel=0.05
    )
    assert max(distances) <= minwise.distance_threshold(0.85, 1e-6)


def test_tree_count_increases_with_depth_and_recall():
    shallow_count, deep_count = (
        minwise.trees_needed(0.85, 0.99, depth) for depth in (1, 16)
    )
    assert shallow_count < deep_count < minwise.trees_needed(0.85, 0.9999, 16)
    assert minwise.trees_needed(1.0, 0.9999, 16) == 1


def test_empty_input_returns_no_groups(spark):
    docs_df = documents(spark, [])
    assert deduplicate_by_group(docs_df, find_near_duplicates(docs_df)).count() == 0
