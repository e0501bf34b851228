"""Character n-grams of words, and bit-sliced Bloom filters to query all languages at once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dinescope.llm.kernels.hashing import mix64, ngram_keys
from dinescope.llm.kernels.runs import from_binary, places, sum_runs

# Bloom filter probes per n-gram, derived by double hashing with the two halves of its key.
PROBES = 3


@dataclass
class LetterGrams:
    """Character n-grams for a batch of texts, extracted once per distinct word.

    `keys` holds `grams_per_word` keys for each distinct word. `words` holds `words_per_text`
    dictionary indices for each text.
    """

    keys: np.ndarray
    grams_per_word: np.ndarray
    words: np.ndarray
    words_per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "LetterGrams":
        """Extract character n-grams of length 1 to `order` from lowercased, space-padded words.

        Non-letters are replaced with spaces. Words with no letters produce no n-grams.
        """
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
        padded = pc.binary_join_element_wise(
            space, pc.utf8_lower(words.dictionary), space, empty
        )
        normalized = pc.if_else(
            pc.match_substring_regex(padded, r"\pL"),
            pc.replace_substring_regex(padded, r" ?[^\pL\pM ]+ ?", " "),
            empty,
        )
        lengths = pc.utf8_length(normalized).to_numpy().astype(np.int64)
        utf32_bytes = from_binary(normalized)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)

        keys = np.column_stack(
            [*ngram_keys(mix64(code_points), lengths[lengths > 0], order)]
        )
        is_valid = places(lengths)[:, None] >= np.arange(order)
        is_valid[:, 0] = code_points != ord(" ")
        grams_per_word = sum_runs(is_valid.ravel(), lengths * order)
        words_per_text = word_lists.value_lengths().to_numpy()
        return cls(
            keys[is_valid], grams_per_word, words.indices.to_numpy(), words_per_text
        )

    def counts(self) -> pa.Table:
        """Return each distinct `gram` and its `count` across all texts."""
        occurrences = np.repeat(np.bincount(self.words), self.grams_per_word)
        grams = pa.table({"gram": self.keys.view(np.int64), "count": occurrences})
        totals = grams.group_by("gram", use_threads=False).aggregate([("count", "sum")])
        return totals.rename_columns({"count_sum": "count"})

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, aligned with `keys`, over all n-gram occurrences in each text."""
        return sum_runs(
            sum_runs(values, self.grams_per_word)[self.words], self.words_per_text
        )


def language_masks(filters: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a bitmask per key, with bit i set if language i might contain the key.

    `filters` has one bitmask per slot. Bit i across all slots is the Bloom filter for language i.
    """
    start = (keys & 0xFFFFFFFF).astype(np.int64)
    step = (keys >> 32 | 1).astype(np.int64)
    masks = filters.take(start % len(filters), axis=0)
    for probe in range(1, PROBES):
        masks &= filters.take((start + probe * step) % len(filters), axis=0)
    return masks


def language_slice(masks: np.ndarray, language_idx: int) -> np.ndarray:
    return masks[:, language_idx >> 3] >> (language_idx & 7) & 1


def false_positive_rates(filters: np.ndarray, num_languages: int) -> np.ndarray:
    """Estimate the false-positive rate of each language's Bloom filter from its fill ratio."""
    return (
        np.array([language_slice(filters, i).mean() for i in range(num_languages)])
        ** PROBES
    )


def estimate_containment(
    grams: LetterGrams, filters: np.ndarray, fp_rates: np.ndarray
) -> np.ndarray:
    """Return an unbiased estimate of the fraction of each text's n-grams found in each language.

    At false-positive rate f, a true fraction s is observed as s + (1 - s) f. Left uncorrected, this
    would favor the languages with the most saturated filters.
    """
    masks = language_masks(filters, grams.keys)
    hit_counts = [
        grams.sum_per_text(language_slice(masks, i)) for i in range(len(fp_rates))
    ]
    totals = sum_runs(grams.grams_per_word[grams.words], grams.words_per_text)
    hit_rates = (
        np.column_stack(hit_counts) / np.where(totals > 0, totals, np.nan)[:, None]
    )
    return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps)
