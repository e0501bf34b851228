"""End-to-end tests for the predefined jobs and the corpus pipeline."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from dinescope.llm import queries
from dinescope.sources.tables import read_table, write_table
from tests.comparing import assert_matches_sql, run_sql, collect_tuples
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_document_rows,
    generate_text,
)


def test_near_duplicate_groups_match_sql(spark, sample):
    expected = run_sql(sample, queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_matches_sql(queries.near_duplicate_groups(spark, sample), expected)


def test_language_prediction_is_accurate_on_held_out_documents(spark, sample):
    held_out_df = queries.predicted_languages(spark, sample).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, sample, "documents"), "doc_id")
    count, accuracy = labelled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 200 < count < 300 and accuracy > 0.98


def test_nearest_embeddings_have_high_recall(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k = zip(ids, ids[np.argsort(-scores, axis=1)[:, :20]], strict=True)
    expected = {
        (query, match)
        for query, matches in top_k
        if query % 20 == 0
        for match in matches
    }
    actual = collect_tuples(
        queries.nearest_embeddings(spark, sample).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.98 * len(
        expected
    )


def test_pipeline_applies_each_stage(spark, tmp_path, monkeypatch):
    rng = Random(8)
    clean = generate_document_rows(200, words=150)
    foreign_text = generate_text(rng, 150).translate(str.maketrans("aiou", "oyea"))
    bad_docs = {
        500: clean[0][1].replace(" ", "$$$ "),
        501: foreign_text,
        502: clean[2][1] + "kalo",
    }
    rows = (
        clean
        + [(doc_id, text, "aa", "s0") for doc_id, text in bad_docs.items()]
        + edge_case_rows()
    )
    input_df = write_table(documents(spark, rows), str(tmp_path), "documents")
    labels = {"doc_id": [*range(150), 500, None], "quality": [1] * 150 + [0, None]}
    pq.write_table(pa.table(labels | {"toxic": [0] * 152}), tmp_path / "labels.parquet")

    stage_inputs = []

    def record_inputs(stage):
        def wrapper(session, docs_df, folder):
            assert docs_df.columns == input_df.columns
            stage_inputs.append(
                [row.doc_id for row in docs_df.select("doc_id").collect()]
            )
            return stage(session, docs_df, folder)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert [set(ids) & {*bad_docs} for ids in stage_inputs[:4]] == [
        {*bad_docs},
        {501, 502},
        {502},
        set(),
    ]
    assert len(set(stage_inputs[3]) & set(range(200))) >= 196
    # Two sources hit the 2x upsampling cap. The third has the very long text and is sampled at about 1.2x.
    ids_by_source = ({*range(start, 200, 3)} & {*stage_inputs[3]} for start in range(3))
    assert [set(map(stage_inputs[4].count, ids)) for ids in ids_by_source] == [
        {2},
        {2},
        {1, 2},
    ]
    assert set(stage_inputs[4]) == set(stage_inputs[3])
    packed_ids = [row.doc_id for row in packed_rows if row.piece == 0]
    assert sorted(packed_ids, key=str) == sorted(stage_inputs[4], key=str)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_table(documents(spark, []), str(tmp_path), "documents")
    labels = {name: pa.array([], pa.int64()) for name in ("doc_id", "quality", "toxic")}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
