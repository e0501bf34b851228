"""64-bit hash keys for words, n-grams and shingles.

Words are delimited by spaces and the characters U+0009 to U+000D. Only A-Z are lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dinescope.llm.kernels.runs import run_offsets, from_binary, places

# Sentinel keys for the start and end of a text. They do not correspond to any word.
START, END = np.uint64(1), np.uint64(2)

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, OOPSLA 2014).
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    keys = keys ^ keys >> 30
    keys *= _MIX_MULTIPLIERS[0]
    keys ^= keys >> 27
    keys *= _MIX_MULTIPLIERS[1]
    keys ^= keys >> 31
    return keys


def combine_hashes(prefix_keys: np.ndarray, last_keys: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the keys of its prefix and its last element."""
    return mix64(prefix_keys * _GOLDEN_RATIO + last_keys)


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word keys and the word count of each text."""
    data, sizes = from_binary(pc.ascii_lower(texts))
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[run_offsets(sizes)] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return hash_spans(data, starts, lengths), np.diff(
        np.searchsorted(starts, run_offsets(sizes))
    )


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `word_keys`, but append an `END` token to each text."""
    words, lengths = word_keys(texts)
    return np.insert(words, run_offsets(lengths)[1:], END), lengths + 1


def lag_within_runs(
    values: np.ndarray, lengths: np.ndarray, fill: int | np.integer
) -> np.ndarray:
    """Lag values by one within each run, starting each with `fill`. Runs must be non-empty."""
    shifted = np.roll(values, 1)
    shifted[run_offsets(lengths)[:-1]] = fill
    return shifted


def ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, for n from 1 to `order`.

    An n-gram that would extend before `START` gets the key of the one beginning at `START`.
    """
    keys = tokens
    yield keys
    for _ in range(1, order):
        keys = combine_hashes(lag_within_runs(keys, lengths, START), tokens)
        yield keys


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct keys of each text's `width`-word shingles.

    A text with fewer than `width` words is a single shingle. A text with no words has no shingles.
    """
    words, lengths = word_keys(texts)
    *_, keys = ngram_keys(words, lengths[lengths > 0], width)
    skipped = np.clip(lengths - 1, 0, width - 1)
    shingles = keys[places(lengths) >= np.repeat(skipped, lengths)]
    return [
        _sorted_unique(run)
        for run in np.split(shingles, run_offsets(lengths - skipped)[1:-1])
    ]


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    keys, is_first = np.sort(keys), np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys[is_first]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in vectorized 8-byte steps. Long spans are rare and hashed individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    first_chunk = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    keys = combine_hashes(lengths.astype(np.uint64), first_chunk)
    for pos in range(8, _LONG_WORD_BYTES, 8):
        idx = np.flatnonzero(lengths > pos)
        chunk = (
            windows[starts[idx] + pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[idx] - pos, 8)]
        )
        keys[idx] = combine_hashes(keys[idx], chunk)
    for span in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        keys[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return keys
