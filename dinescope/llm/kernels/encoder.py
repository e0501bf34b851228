"""Encode text with the `tokenizers` library, caching the token ids of recurring words."""

import json
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dinescope.llm.kernels.hashing import hash_spans
from dinescope.llm.kernels.runs import run_offsets, from_binary, sum_runs, to_binary

# The cache is cleared when it reaches this many fragments, or this many bytes of text or of ids.
_MEMO_ENTRIES = 1 << 21
_CACHE_BYTES = 32 << 20
_CACHE_SLOTS = 4 * _MEMO_ENTRIES

# Tokenizer steps known not to depend on context across the split points from `_cuts`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_SPLITTING_STEPS = (
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = ({"type": "NFC"}, {"type": "Lowercase"}, _BYTE_LEVEL, *_SPLITTING_STEPS)
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Latin, Greek and Cyrillic letters. None of them composes with a preceding letter.
_LETTERS = [
    char
    for char in map(chr, range(0x460))
    if unicodedata.category(char) in ("Lu", "Ll")
]


class Encoder:
    """Caching encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`.

    Texts are split at boundaries the tokenizer itself would use, and the ids of recent fragments
    are cached. On a cache miss, a single plain word goes directly to the tokenizer's model, at a
    quarter of the cost. With an unrecognized tokenizer configuration, texts are not split.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._fragments = _BytePool()
        self._ids = _BytePool()

        self._cuts_texts = _supports_fragment_encoding(json.loads(definition))
        self._spelling = _spelling(self._tokenizer) if self._cuts_texts else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain_word = re.compile(
            f" ?[{letters}]+" if letters else "(?!)"
        ).fullmatch
        self._begins_word = np.ones(256, bool)
        self._begins_word[[*range(33), *_UNICODE_SPACE_LEAD_BYTES, ord("<")]] = False

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Nulls count as empty."""
        data, sizes = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[run_offsets(sizes)] = True
        if self._cuts_texts:
            is_boundary[self._cuts(data, is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = to_binary(data, np.diff(boundaries)).dictionary_encode()
        encoded = self._look_up(fragments.dictionary).take(fragments.indices)
        ids, fragment_lengths = from_binary(encoded, np.uint32)
        lengths = sum_runs(
            fragment_lengths, np.diff(np.searchsorted(boundaries, run_offsets(sizes)))
        )
        if end_id is None:
            return ids, lengths
        return np.insert(ids, run_offsets(lengths)[1:], end_id), lengths + 1

    def _cuts(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Find split points: before the whitespace preceding a word, and between a-z and , or ."""
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[
            self._begins_word[data[spaces + 1]] & ~is_text_start[spaces + 1]
        ]
        letters = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
        letters = letters[(data[letters] >= ord("a")) & (data[letters] <= ord("z"))]
        return np.concatenate([spaces, letters + 1])

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Encode distinct fragments via the cache, comparing bytes to rule out hash collisions."""
        data, sizes = from_binary(fragments)
        slots = (
            hash_spans(data, run_offsets(sizes)[:-1], sizes).view(np.int64)
            % _CACHE_SLOTS
        )
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._fragments.take(entries), fragments)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        uncached = fragments.take(miss_indices)
        encoded = self._tokenize(uncached)
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, encoded)

        if self._fragments.has_room(uncached) and self._ids.has_room(encoded):
            self._slots[slots[miss_indices]] = self._fragments.extend(uncached)
            self._ids.extend(encoded)
        else:
            self._slots[:] = 0
            self._fragments, self._ids = _BytePool(), _BytePool()
        return ids

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        ids = array("I")
        offsets = [0]
        tokenize_word = self._tokenizer.model.tokenize
        for fragment in fragments.to_numpy(zero_copy_only=False):
            text = fragment.decode(errors="replace")
            if self._is_plain_word(text):
                ids.fromlist(
                    [
                        token.id
                        for token in tokenize_word(text.translate(self._spelling))
                    ]
                )
            else:
                (encoding,) = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )
                ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return to_binary(np.array(ids, np.uint32), np.diff(offsets))


class _BytePool:
    """A fixed-size buffer of byte strings, indexed in insertion order. Entry 0 is empty."""

    def __init__(self):
        self._data = np.empty(_CACHE_BYTES, np.uint8)
        self._edges = np.zeros(_MEMO_ENTRIES + 1, np.int32)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers).take(indices)

    def has_room(self, strings: pa.Array) -> bool:
        free_bytes = _CACHE_BYTES - int(self._edges[self._count])
        return (
            self._count + len(strings) <= _MEMO_ENTRIES and strings.nbytes <= free_bytes
        )

    def extend(self, strings: pa.Array) -> np.ndarray:
        """Append the strings and return their indices."""
        data, sizes = from_binary(strings)
        used_bytes = self._edges[self._count]
        indices = self._count + np.arange(len(sizes))
        self._data[used_bytes : used_bytes + len(data)] = data
        self._edges[indices + 1] = used_bytes + np.cumsum(sizes)
        self._count += len(sizes)
        return indices


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each in-word letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    probe_words = {ord(letter): pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    letter_map = {
        codepoint: words[0][1:-1]
        for codepoint, words in probe_words.items()
        if len(words) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1], **letter_map}


def _supports_fragment_encoding(config: dict) -> bool:
    """Check whether a tokenizer produces the same ids for a text and for its fragments."""

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(pattern.items() <= step.items() for pattern in patterns)

    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(sequence_key, [config[stage]])
    drops_spaces = any(matches_any(step, _SPLITTING_STEPS[1:]) for step in steps)
    safe_steps = (*_LOCAL_STEPS, _COLLAPSE_WHITESPACE) if drops_spaces else _LOCAL_STEPS
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, safe_steps) for step in steps)
        and all(_is_split_safe_token(token) for token in config["added_tokens"])
    )


def _is_split_safe_token(token: dict) -> bool:
    """Check that an added token, like `<|end|>`, is never split and does not depend on context."""
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        token["content"][0] == "<"
        and not set(token["content"]) & set(" \n,.")
        and not is_context_sensitive
    )
