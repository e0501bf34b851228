"""Round-trip and random-access tests for token files using directly addressable codes."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from dinescope.errors import SetupError
from dinescope.llm.kernels.addressable import (
    TokenFile,
    optimal_chunk_widths,
    encode_file,
)
from dinescope.llm.token_files import read_documents, tokens_at, write_token_files
from dinescope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_document_rows


def encode_single_document(ids: np.ndarray) -> bytes:
    return encode_file(pa.array([1]), ids, np.array([len(ids)]))


@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [0, 1, 9, 32])
def test_token_file_supports_random_access(count, bits):
    rng = np.random.default_rng(count)
    ids = np.uint32(
        rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    )
    ids[-1:] = 2**bits - 1
    token_file = TokenFile(encode_single_document(ids))
    positions = rng.permutation(count)
    assert token_file.all_tokens().tolist() == ids.tolist()
    assert token_file.tokens_at(positions).tolist() == ids[positions].tolist()
    with pytest.raises(IndexError):
        token_file.tokens_at(np.array([count]))


def test_small_ids_are_encoded_compactly():
    ids = np.uint32([7] * 99_000 + [60_000] * 1000)
    assert optimal_chunk_widths(ids) == [3, 13]
    assert len(encode_single_document(ids)) < 4.3 * len(ids) / 8


def test_rejects_invalid_magic_bytes_and_truncated_files():
    content = encode_single_document(np.arange(1000, dtype=np.uint32))
    for corrupt_content in (b"not ours" + content[8:], content[:-16]):
        with pytest.raises(ValueError):
            TokenFile(corrupt_content)


def test_token_files_round_trip_corpus_in_order(spark, tmp_path, word_bpe, uncoalesced):
    rows = generate_document_rows(60) + edge_case_rows()
    folder = str(tmp_path / "token files é")
    manifest = write_token_files(
        documents(spark, rows), folder, word_bpe.path, 2, 1000
    ).collect()
    stored = read_documents(spark, folder).orderBy("start").collect()

    expected = [
        (row[0], np.uint32([*word_bpe.ids(row[1]), 2]).tobytes()) for row in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        *sorted(r[0] for r in rows if r[0] is not None),
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([r.n_tokens for r in stored[:-1]]),
    ]
    assert len(manifest) > 5
    assert {entry.file for entry in manifest} == {
        path.name for path in Path(folder).glob("*.dac")
    }

    corpus = np.frombuffer(b"".join(row.ids for row in stored), np.uint32).tolist()
    valid_positions = [*range(0, len(corpus), 37), len(corpus) - 1]
    lookup_rows = [
        (position,) for position in (*valid_positions, 0, None, -1, len(corpus))
    ]
    actual_df = tokens_at(
        create_local_dataframe(spark, lookup_rows, "position bigint"), folder
    )
    assert_same_rows(
        actual_df, {(position, corpus[position]) for position in valid_positions}
    )

    with pytest.raises(SetupError):
        write_token_files(documents(spark, rows), folder, word_bpe.path, 2)
    # Deliberately corrupt a file to trigger a checksum failure.
    corrupt_path = Path(folder) / manifest[0].file
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:-8] + b"12345678")
    with pytest.raises(PythonException, match="checksum"):
        read_documents(spark, folder).collect()


def test_empty_input_writes_no_token_files(spark, output, word_bpe):
    assert (
        write_token_files(documents(spark, []), output, word_bpe.path, 2).count() == 0
    )
    assert read_documents(spark, output).count() == 0
