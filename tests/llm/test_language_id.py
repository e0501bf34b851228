"""Test language identification: held-out accuracy and Bloom filter membership against exact sets."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dinescope.llm.kernels.letter_grams import (
    LetterGrams,
    estimate_containment,
    false_positive_rates,
    language_masks,
    language_slice,
)
from dinescope.llm.language_id import LanguageFilters
from tests.comparing import collect_tuples
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, generate_text


def generate_script_text(
    rng: Random, script_id: int, alphabet_size: int, n_words: int
) -> str:
    """Generate random words from an alphabet unique to `script_id`."""
    alphabet = [chr(0x4E00 + 100 * script_id + n) for n in range(alphabet_size)]
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(n_words))


def test_words_are_padded_lowercased_and_stripped_of_non_letters():
    ngrams = LetterGrams.of(pa.array(["ab", "«AB»!", "12 ?", None, "ab ab"]), order=3)
    assert ngrams.sum_per_text(np.ones(len(ngrams.keys), int)).tolist() == [
        7,
        7,
        0,
        0,
        14,
    ]
    assert ngrams.counts()["count"].to_pylist() == [4] * 7


def test_classifies_short_held_out_texts_despite_label_noise(spark):
    rng, languages = Random(0), list(SYLLABLES)
    labels = [
        (lang, lang if n % 10 else rng.choice(languages))
        for n in range(60)
        for lang in languages
    ]
    train_rows = [
        (0, generate_text(rng, 80, lang), label, None) for lang, label in labels
    ]
    model = LanguageFilters.train(documents(spark, train_rows + edge_case_rows()))

    held_out_rows = [
        (n, generate_text(rng, 4, languages[n % 3]), "misleading", "s0")
        for n in range(300)
    ]
    rows = [*held_out_rows, *edge_case_rows(), (9010, "12 + 3 = 15 \u0301", "aa", "s0")]
    results = model.identify(documents(spark, rows)).collect()
    predictions = {row.doc_id: row.lang_pred for row in results}
    assert len(results) == len(rows)
    assert sum(predictions[n] == languages[n % 3] for n in range(300)) >= 297
    assert {n for n, lang in predictions.items() if lang not in languages} == {
        9000,
        9001,
        9002,
        9010,
    }
    assert all(
        0 <= row.margin <= row.score <= (row.lang_pred != "und") for row in results
    )


def test_saturated_filter_has_no_false_negatives_or_score_bias(spark):
    rng = Random(1)
    texts = [
        generate_script_text(rng, 0, 60, 150),
        *(generate_script_text(rng, n, 3, 100) for n in range(1, 10)),
    ]
    rows = [(n, text, f"l{n}", None) for n, text in enumerate(texts)]
    cells = LanguageFilters.train(documents(spark, rows), max_bytes=4096).cells
    fp_rates = false_positive_rates(cells, 10)
    assert cells.shape == (2048, 2) and fp_rates[0] > 0.5 > 0.05 > fp_rates[9]

    for lang_index, text in enumerate(texts):
        keys = LetterGrams.of(pa.array([text]), 4).keys
        assert language_slice(language_masks(cells, keys), lang_index).all()
    unseen_ngrams = LetterGrams.of(
        pa.array([generate_script_text(rng, 20, 99, 2000)]), 4
    )
    assert estimate_containment(unseen_ngrams, cells, fp_rates)[0] == pytest.approx(
        np.zeros(10), abs=0.1
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageFilters.train(documents(spark, []))
    assert collect_tuples(
        model.identify(documents(spark, [(1, "word", "aa", None)]))
    ) == [(1, "und", 0, 0)]
    assert model.identify(documents(spark, [])).count() == 0
