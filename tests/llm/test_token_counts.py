"""Test the token ledger's incremental totals against a full recount of the corpus."""

import os
from collections import defaultdict

import numpy as np
import pytest

from dinescope.errors import ConstraintError, SetupError
from dinescope.llm import token_counts
from dinescope.llm.token_counts import (
    TokenLedger,
    count_tokens,
    deletion_changes,
    inserted,
    revision_changes,
    tokenizer_version,
)
from dinescope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import documents, edge_case_rows, generate_document_rows

TOKEN_COUNT_SCHEMA = "source string, lang string, tokenizer_version string, n_tokens bigint, n_bytes bigint"


def reference_token_counts(rows: list[tuple], tokenizers: list) -> list[tuple]:
    totals = defaultdict(lambda: np.zeros(3, int))
    for tokenizer in tokenizers:
        version = tokenizer_version(tokenizer.path)
        for _, text, lang, source in rows:
            counts = (1, len(tokenizer.ids(text)), len((text or "").encode()))
            totals[source, lang, version] += counts
    return [(*key, *sums.tolist()) for key, sums in totals.items()]


def test_totals_reflect_inserts_updates_and_deletes(spark, output, byte_bpe, word_bpe):
    def compute_counts(rows: list[tuple]):
        return count_tokens(
            documents(spark, rows, parts=1), [byte_bpe.path, word_bpe.path]
        )

    regular = generate_document_rows(12)
    edge_cases = edge_case_rows()
    ledger = TokenLedger(spark, output)
    updated = [
        (doc_id, text[:50], "cc", source) for doc_id, text, _, source in regular[:4]
    ]
    ledger.commit("load", inserted(compute_counts(regular + edge_cases)))
    ledger.commit(
        "edit", revision_changes(compute_counts(regular[:4]), compute_counts(updated))
    )
    ledger.commit("drop", deletion_changes(compute_counts(edge_cases[:6])))

    tokenizers = [byte_bpe, word_bpe]
    assert_same_rows(
        ledger.totals(),
        reference_token_counts(updated + regular[4:] + edge_cases[6:], tokenizers),
    )
    assert_same_rows(
        ledger.totals(as_of="load"),
        reference_token_counts(regular + edge_cases, tokenizers),
    )
    assert sum(row.n_docs for row in ledger.delta("drop").collect()) == -12
    assert compute_counts([]).count() == 0


def test_batch_commits_are_atomic_and_idempotent(spark, output, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    batch_df = create_local_dataframe(
        spark, [("s", None, "v", 5, None)], TOKEN_COUNT_SCHEMA
    )
    ledger = TokenLedger(spark, output)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(token_counts, "publish_folder", raise_interrupt)
        ledger.commit("first", inserted(batch_df))
    assert collect_tuples(ledger.totals()) == [] and os.listdir(output) == []

    assert ledger.commit("first", inserted(batch_df))
    assert ledger.commit("empty", inserted(batch_df.limit(0)))
    assert not TokenLedger(spark, output).commit("first", inserted(batch_df))
    with pytest.raises(ConstraintError):
        ledger.commit("too-much", deletion_changes(batch_df.union(batch_df)))
    with pytest.raises(SetupError):
        ledger.commit("../elsewhere", inserted(batch_df))
    assert ledger.batches() == ["first", "empty"]
    assert collect_tuples(ledger.totals()) == [("s", None, "v", 1, 5, 0)]
