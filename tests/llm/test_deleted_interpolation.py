"""Test the deleted interpolation model against an in-memory reference implementation."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinescope.llm.common import count_exchange
from dinescope.llm.common.texts import doc_id_bucket
from dinescope.llm.deleted_interpolation import CountedCorpus, score_corpus
from dinescope.llm.kernels import runs
from dinescope.llm.kernels.interpolation import (
    BUCKETS_PER_ORDER,
    uniform_weights,
    fit_weights,
    held_out_counts,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import documents, split_lowercase_words, edge_case_rows

START, END = " start", " end"


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [START, START, *split_lowercase_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def brute_force_scores(rows: list[tuple], weights: np.ndarray) -> list[tuple]:
    train_trigrams = [
        trigram
        for row in rows
        if not is_held_out(row[0])
        for trigram in extract_trigrams(row[1])
    ]
    ngram_counts = Counter(
        trigram[-n:] for trigram in train_trigrams for n in (1, 2, 3)
    )
    context_counts = Counter(
        trigram[-n:-1] for trigram in train_trigrams for n in (1, 2, 3)
    )
    total = len(train_trigrams)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(trigram: tuple) -> float:
        seen_orders = [n for n in (1, 2, 3) if context_counts[trigram[-n:-1]]]
        bucket = (
            context_counts[trigram[-seen_orders[-1] : -1]].bit_length()
            if seen_orders[-1] > 1
            else 0
        )
        components = [
            1 / (vocab_size + 1),
            *(
                ngram_counts[trigram[-n:]] / context_counts[trigram[-n:-1]]
                for n in seen_orders
            ),
        ]
        return (
            weights[seen_orders[-1] * BUCKETS_PER_ORDER + bucket][: len(components)]
            @ components
        )

    expected = []
    for doc_id, text, *_ in rows:
        counts = [ngram_counts[trigram[-1:]] for trigram in extract_trigrams(text)]
        unigram_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (vocab_size + 1))) for c in counts
        )
        score = sum(
            math.log10(probability(trigram)) for trigram in extract_trigrams(text)
        )
        n_in_vocab = np.count_nonzero(counts)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(counts),
                n_in_vocab,
                total,
                unigram_score,
                score,
            )
        )
    return expected


def generate_markov_text(rng: Random) -> str:
    """Generate text from a mostly deterministic first-order Markov chain."""
    states = [rng.randrange(50)]
    for _ in range(80):
        states.append(
            (7 * states[-1] + 1) % 50 if rng.random() < 0.8 else rng.randrange(50)
        )
    return " ".join(f"W{state}" for state in states)


def test_scores_match_brute_force_and_beat_unigram_baseline(spark, monkeypatch):
    monkeypatch.setattr(runs, "SLICE_BYTES", 4000)
    monkeypatch.setattr(count_exchange, "BLOCK_TOKENS", 3000)
    monkeypatch.setattr(count_exchange, "_SHARD_KEYS", 5000)
    rng = Random(0)
    rows = [
        (n, generate_markov_text(rng), "aa", "s0") for n in range(300)
    ] + edge_case_rows()
    corpus = CountedCorpus.of(documents(spark, rows), doc_id_bucket(10) == 0, 3, 0.1)
    weights = corpus.learn_weights()
    scores = collect_tuples(corpus.scores(weights))

    assert weights.sum(axis=1) == pytest.approx(1)
    assert ((weights > 0) == (uniform_weights(3) > 0)).all()
    assert_same_rows(scores, brute_force_scores(rows, weights))

    def sum_held_out(scored_rows: list[tuple], column_index: int) -> float:
        return sum(
            row[column_index] for row in scored_rows if row[1] and 0 <= row[0] < 300
        )

    uniform_score = sum_held_out(brute_force_scores(rows, uniform_weights(3)), 6)
    assert sum_held_out(scores, 6) > uniform_score > sum_held_out(scores, 5)


def test_expectation_maximisation_recovers_known_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([0.1, 0.3, 0.6])
    models = rng.dirichlet(np.full(200, 0.2), size=3)
    components = models[:, rng.choice(200, size=200_000, p=true_weights @ models)]
    *_, sums = held_out_counts(np.zeros(200_000, int), components)
    fitted_weights = fit_weights(
        sums[:, 0], sums[:, 1:] / sums[:, :1], np.full(3, 1 / 3)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.01)


def test_empty_training_set_assigns_probability_one_to_every_token(spark):
    docs_df = documents(spark, [(1, "a b", None, None)])
    assert_same_rows(
        score_corpus(docs_df, F.lit(True), order=2), [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    )


def test_empty_input_returns_no_scores(spark):
    assert score_corpus(documents(spark, []), F.lit(False), order=1).count() == 0
