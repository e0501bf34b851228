"""Test Kneser-Ney against a recursive reference model, and the classifier on held-out texts."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from dinescope.llm import kneser_ney
from dinescope.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey, estimate_discounts
from dinescope.llm.quality_classifier import classify_by_perplexity
from dinescope.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    generate_document_rows,
    generate_text,
)

START, END = " start", " end"


def extract_ngrams(text: str | None) -> list[tuple]:
    tokens = [START, *split_lowercase_words(text), END]
    return [tuple(tokens[max(0, end - 3) : end]) for end in range(2, len(tokens) + 1)]


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None]):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for n in (3, 2):
            counts.update([gram[1:] for gram in counts if len(gram) == n])
        self.followers = defaultdict(dict)
        for gram, count in counts.items():
            self.followers[gram[:-1]][gram[-1]] = count
        counts_of_counts = Counter((len(gram), count) for gram, count in counts.items())
        self.cuts = [
            (0, *estimate_discounts([counts_of_counts[n, k] for k in (1, 2, 3, 4)]))
            for n in (1, 2, 3)
        ]
        self.sums = {
            context: (
                sum(next_word_counts.values()),
                sum(self.cut(context, c) for c in next_word_counts.values()),
            )
            for context, next_word_counts in self.followers.items()
        }

    def cut(self, context: tuple, count: int) -> float:
        return self.cuts[len(context)][min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discounted_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.cut(context, count) + discounted_mass * lower_order_prob
        ) / total


def test_discounts_match_formula():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([10, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


def test_join_based_scores_match_recursive_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_HOT_SLOTS", 256)
    train_rows = generate_document_rows(60) + edge_case_rows()
    reference = ReferenceNgramModel([row[1] for row in train_rows])
    assert FALLBACK_DISCOUNTS not in [discounts[1:] for discounts in reference.cuts]
    for context in [
        (START,),
        extract_ngrams(train_rows[0][1])[5][:2],
        ("never", "seen"),
    ]:
        vocab = [*reference.followers[()], "unknown"]
        assert sum(
            reference.probability((*context, word)) for word in vocab
        ) == pytest.approx(1)

    texts = [row[1] for row in train_rows[55:] + generate_document_rows(20, seed=9)] + [
        "never seen"
    ]
    model = KneserNey.train(documents(spark, train_rows))
    scored_rows = model.score(
        create_local_dataframe(spark, list(enumerate(texts)), "n int, text string")
    ).collect()
    assert len(scored_rows) == len(texts)
    for n, n_tokens, log10_probability, perplexity in scored_rows:
        log_probs = [
            math.log10(reference.probability(ngram))
            for ngram in extract_ngrams(texts[n])
        ]
        assert n_tokens == len(log_probs)
        assert log10_probability == pytest.approx(
            sum(log_probs), abs=3e-6 * len(log_probs)
        )
        assert perplexity == pytest.approx(
            10 ** (-sum(log_probs) / len(log_probs)), rel=1e-5
        )


def test_uses_per_language_thresholds(spark):
    rng = Random(2)
    clean_rows = generate_document_rows(500, words=100)
    junk_texts = [
        " ".join(f"{rng.getrandbits(30):x}" for _ in range(80)) for _ in range(20)
    ]
    junk_rows = [
        (1000 + n, text, ["aa", "bb"][n % 2], "s0") for n, text in enumerate(junk_texts)
    ]
    untrusted_lang_rows = [
        (2000 + n, generate_text(rng, 100, "cc"), "cc", "s0") for n in range(10)
    ]
    rows = clean_rows + junk_rows + untrusted_lang_rows + edge_case_rows()
    trusted_ids = [*range(300), 0, None, 9000, 9001, -7]
    trusted_df = create_local_dataframe(
        spark, [(doc_id,) for doc_id in trusted_ids], "doc_id bigint"
    )
    docs_df = documents(spark, rows)
    results = classify_by_perplexity(
        docs_df, trusted_df, order=2, max_training_bytes=60_000
    ).collect()

    accepted_ids = {row.doc_id for row in results if row.kept}
    assert len(results) == len(rows) and all(row.kept is not None for row in results)
    assert len(accepted_ids & set(range(300, 500))) >= 196 and accepted_ids >= set(
        range(2000, 2010)
    )
    assert not accepted_ids & {*range(1000, 1020), 9000, 9001, 9002}
    assert len({row.threshold for row in results if row.lang}) == 3
    train_text = "".join(clean_rows[row.doc_id][1] for row in results if row.trained_on)
    assert 55_000 < len(train_text.encode()) <= 60_000


def generate_junk_text(rng: Random) -> str:
    """Generate synthetic junk text from random hexadecimal tokens."""
    return " ".join(f"{rng.getrandbits(30):x}" for _ in range(80))


def test_rejects_junk_in_languages_with_few_or_no_trusted_documents(spark):
    rng = Random(3)
    rows = generate_document_rows(300, words=100)
    trusted_ids, clean_ids, junk_ids = list(range(300)), set(), set()
    for lang, n_trusted, n_junk in [
        ("none", 0, 8),
        ("one", 1, 8),
        ("few", 8, 8),
        ("spam", 12, 90),
    ]:
        start_id = len(rows)
        texts = [generate_text(rng, 100) for _ in range(30)] + [
            generate_junk_text(rng) for _ in range(n_junk)
        ]
        rows += [(n, text, lang, "s0") for n, text in enumerate(texts, start_id)]
        trusted_ids += range(start_id, start_id + n_trusted)
        clean_ids.update(range(start_id, start_id + 30))
        junk_ids.update(range(start_id + 30, len(rows)))
    trusted_df = create_local_dataframe(
        spark, [(doc_id,) for doc_id in trusted_ids], "doc_id bigint"
    )
    results = classify_by_perplexity(
        documents(spark, rows), trusted_df, order=1
    ).collect()

    accepted_ids = {row.doc_id for row in results if row.kept}
    assert not accepted_ids & junk_ids and accepted_ids >= clean_ids


def test_small_trusted_set_separates_clean_text_from_junk(spark):
    rng = Random(4)
    texts = [generate_text(rng, 400) for _ in range(100)] + [
        generate_junk_text(rng) for _ in range(20)
    ]
    docs_df = documents(spark, [(n, text, "aa", "s0") for n, text in enumerate(texts)])
    trusted_df = create_local_dataframe(
        spark, [(doc_id,) for doc_id in range(6)], "doc_id bigint"
    )
    accepted_ids = {
        row.doc_id
        for row in classify_by_perplexity(docs_df, trusted_df, order=1).collect()
        if row.kept
    }
    assert accepted_ids <= set(range(100)) and len(accepted_ids) >= 98


@pytest.mark.parametrize("rows", [[], [(1, "any text", None, None)]])
def test_empty_trusted_set_rejects_no_documents(spark, rows):
    trusted_df = create_local_dataframe(spark, [], "doc_id bigint")
    results = classify_by_perplexity(
        documents(spark, rows), trusted_df, order=1
    ).collect()
    assert [row.kept for row in results] == [True] * len(rows)
