"""Test source mixing against hand-computed targets and systematic sampling guarantees."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from dinescope.llm.common.steps import with_prefix_sum
from dinescope.llm.mixing import (
    emit_copies,
    mix_sources,
    named_weights,
    round_robin_weights,
)
from dinescope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_document_rows,
    split_words,
)


def test_prefix_sum_handles_duplicate_rows_across_partitions(spark, as_if_large):
    groups = {"hot": [1] * 200, None: list(range(50)), "rare": [7]}
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    df = create_local_dataframe(spark, rows, "key string, amount bigint").repartition(5)
    expected = [
        (key, amount, prefix_sum)
        for key, amounts in groups.items()
        for amount, prefix_sum in zip(
            amounts, accumulate(amounts, initial=0), strict=False
        )
    ]
    assert_same_rows(
        with_prefix_sum(df, F.col("amount"), ["key"], ["amount"], "sum"), expected
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The budget is 1,500 words at weights 3, 1, 2, 3. "B" is capped at 200, and
    # redistributing its excess pushes "é" over its own cap of 400.
    sizes = {"B": 100, "a": 300, "é": 200, None: 400}
    texts = [
        (source, "w " * n)
        for source, size in sizes.items()
        for n in [1, 2, 3, 4] * (size // 10)
    ]
    rows = [(doc_id, text, "aa", source) for doc_id, (source, text) in enumerate(texts)]
    mix_df = mix_sources(documents(spark, rows), round_robin_weights([3, 1, 2]), 1.5)

    sampled_words = defaultdict(int)
    for row in mix_df.collect():
        sampled_words[row.source, row.source_size, row.target] += row.taken
        assert (
            abs(row.copies - row.expected_copies) < 1
            and row.taken == row.copies * row.size
        )
    assert set(sampled_words) == {
        ("B", 100, 200),
        ("a", 300, 225),
        ("é", 200, 400),
        (None, 400, 675),
    }
    assert all(
        abs(n_words - target) < 4 for (_, _, target), n_words in sampled_words.items()
    )

    rerun_df = mix_sources(
        documents(spark, rows[::-1], parts=5), round_robin_weights([3, 1, 2]), 1.5
    )
    assert_same_rows(rerun_df, mix_df)


def test_edge_case_rows_have_expected_sizes_and_copies(spark):
    rows = generate_document_rows(30) + edge_case_rows()
    docs_df = documents(spark, rows)
    mix_df = mix_sources(
        docs_df, named_weights({"s0": 1.0, "s1": 0.0, None: 1.0}, default=0.5), 3.0
    )

    def expected_copies(source: str | None) -> int:
        return 0 if source in ("s1", None) else 2

    expected = [
        (row[0], len(split_words(row[1])), expected_copies(row[3])) for row in rows
    ]
    assert_same_rows(mix_df.select("doc_id", "size", "copies"), expected)
    emitted_df = emit_copies(docs_df, mix_df)
    assert emitted_df.columns == docs_df.columns
    assert Counter(row[:4] for row in collect_tuples(emitted_df)) == Counter(
        row for row in rows for _ in range(expected_copies(row[3]))
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), round_robin_weights([1])).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        round_robin_weights([1, -1])
