"""Splitting, hashing and tokenizing inside a task."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dinescope.llm.kernels import encoder
from dinescope.llm.kernels.hashing import shingle_sets, word_keys
from dinescope.llm.kernels.runs import decode_varints, encode_varints, split_into_spans
from tests.llm.corpora import split_lowercase_words

SPACES = " " * 8 + "\n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000"
CHARACTERS = ".,as'ÉİßΟΣжу語😀7<!\x00"
TEXT_FRAGMENTS = [
    *SPACES,
    *CHARACTERS,
    "ll",
    "The",
    "the",
    "e\u0301",
    "<|endoftext|>",
    "ab" * 4,
    "x" * 33,
]


def random_texts(count: int, seed: int = 0) -> list[str | None]:
    random = Random(seed)
    return [
        None,
        *(
            "".join(random.choices(TEXT_FRAGMENTS, k=random.randrange(30)))
            for _ in range(count)
        ),
    ]


def test_words_get_equal_keys_exactly_if_they_are_equal():
    texts = random_texts(3000)
    keys, lengths = word_keys(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert lengths.tolist() == [len(split_lowercase_words(text)) for text in texts]
    assert (
        len(set(zip(words, keys.tolist(), strict=True)))
        == len(set(words))
        == len(set(keys))
    )


def test_short_texts_are_one_shingle_and_blank_ones_none():
    texts = [None, " ", "a", "A b", "a b c", "a b c a b c", "a  B"]
    sets = shingle_sets(pa.array(texts), 3)
    assert [len(keys) for keys in sets] == [0, 0, 1, 1, 1, 3, 1]
    assert sets[3] == sets[6] and sets[4][0] in sets[5] and sets[3][0] not in sets[5]
    assert [
        len(keys) for keys in shingle_sets(pa.array([None, ""], pa.string()), 3)
    ] == [0, 0]


def test_varints_round_trip():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**40, 2**63 - 1, 5])
    data, sizes = encode_varints(values)
    assert sizes.tolist() == [1, 1, 1, 2, 2, 3, 6, 9, 1]
    assert decode_varints(data).tolist() == values.tolist()


def test_spans_cover_all_rows_and_end_after_a_huge_one():
    assert split_into_spans(np.array([4, 4, 4, 99, 0, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert split_into_spans(np.array([], int), 10) == []


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
@pytest.mark.parametrize("memo_entries", [1 << 21, 1500])
def test_encoder_agrees_with_the_library(request, monkeypatch, name, memo_entries):
    monkeypatch.setattr(encoder, "_MEMO_ENTRIES", memo_entries)
    known = request.getfixturevalue(name)
    remembering = encoder.Encoder(Path(known.path).read_text(encoding="utf-8"))
    for seed in range(25):
        texts = [*random_texts(200, seed), " ".join(map(chr, range(0x460)))]
        ids, lengths = remembering.encode(pa.array(texts), end_id=2)
        found = [run.tolist() for run in np.split(ids, np.cumsum(lengths)[:-1])]
        assert found == [[*known.ids(text), 2] for text in texts]
    assert remembering.encode(pa.array([None, ""]))[1].tolist() == [0, 0]


def test_an_unfamiliar_tokenizer_gets_whole_texts(byte_bpe):
    settings = json.loads(Path(byte_bpe.path).read_text(encoding="utf-8"))
    settings["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(settings)
    text = "one, two.\nthree"
    ids, _ = encoder.Encoder(definition).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(definition).encode(text).ids
