"""Test text statistics against a Python reference and robust estimates against NumPy."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from dinescope.llm import robust_covariance
from dinescope.llm.common.verdicts import drop_rejected
from dinescope.llm.quality_rules import classify_by_rules
from dinescope.llm.robust_covariance import chi_squared_quantile, fit_mcd
from dinescope.llm.text_statistics import text_statistics
from dinescope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_document_rows,
    generate_text,
    split_words,
)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        len(set(words)),
        len(chars),
        sum(char in "#*$%&|<>" for char in chars),
        sum(char.isupper() for char in chars),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference_without_python_udf_or_shuffle(spark):
    rng = Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r",
        "É",
        "#|",
        "😀",
        " ",
        "\x85",
        " \t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(30)]
    texts += ["a " * 5, "a " * 6, "a " * 50_000, *(row[1] for row in edge_case_rows())]
    actual_df = text_statistics(
        create_local_dataframe(spark, list(enumerate(texts)), "n int, text string")
    )
    assert_same_rows(
        actual_df, [(n, *reference_statistics(text)) for n, text in enumerate(texts)]
    )

    range_stats_df = text_statistics(spark.range(1).selectExpr("string(id) AS text"))
    plan = range_stats_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    points = rng.multivariate_normal([5, -2, 0], true_cov, size=4000)
    contaminated = np.vstack([points, rng.normal([9, -8, 0], 0.3, size=(1000, 3))])
    cohorts = {"clean": points, "spoilt": contaminated, "constant": np.ones((9, 3))}
    rows = [(name, x) for name, matrix in cohorts.items() for x in matrix.tolist()]
    df = create_local_dataframe(spark, rows, "cohort string, x array<double>")
    fits = {row.cohort: row for row in fit_mcd(df, [0.01] * 3, 0.75).collect()}

    def get_covariance(cohort: str) -> np.ndarray:
        return np.linalg.inv(np.reshape(fits[cohort].precision, (3, 3)))

    assert get_covariance("clean") == pytest.approx(true_cov, abs=0.15)
    assert fits["clean"].log_det == pytest.approx(
        np.linalg.slogdet(get_covariance("clean"))[1]
    )
    assert fits["spoilt"].centre == pytest.approx([5, -2, 0], abs=0.1)
    assert get_covariance("spoilt") / get_covariance("spoilt")[0, 0] == pytest.approx(
        true_cov, abs=0.15
    )
    assert get_covariance("constant") == pytest.approx(np.eye(3) * 1e-4)


def test_mahalanobis_distances_with_added_variances_match_numpy(spark):
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    centre = [5.0, -2.0, 0.0]
    points = np.random.default_rng(1).normal(size=(20, 3))
    precision = np.linalg.inv(covariance).ravel().tolist()
    rows = [
        (n, x, centre, precision) for n, x in enumerate([*points.tolist(), None], 1)
    ]
    schema = "n int, x array<double>, centre array<double>, precision array<double>"
    df = create_local_dataframe(spark, rows, schema)
    df = df.withColumn("covariance", robust_covariance.estimated_covariance(3))
    actual = (
        robust_covariance.with_distance(df, ["1 / n", "0D", "4 / n"])
        .orderBy("n")
        .collect()
    )

    expected = [
        (
            deviation
            @ np.linalg.solve(covariance + np.diag([1 / n, 0, 4 / n]), deviation)
        )
        ** 0.5
        for n, deviation in enumerate(points - centre, 1)
    ]
    assert [row.distance for row in actual] == pytest.approx([*expected, None])


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_squared_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_outliers_are_detected_per_source(spark):
    rng = Random(5)
    clean = generate_document_rows(360, words=150)
    tabular = [
        (1000 + n, generate_text(rng, 150).replace(" ", " | "), "aa", "lists")
        for n in range(60)
    ]
    outlier_texts = [
        tabular[0][1],
        clean[0][1].upper(),
        clean[0][1].replace(" ", "### "),
    ]
    invalid_texts = [
        "one two three four five six seven eight nine",
        "to be or not to be " * 20,
    ]
    rejected = [
        (2000 + n, text, "aa", "s0")
        for n, text in enumerate(outlier_texts + invalid_texts)
    ]
    rare = [
        (3000, generate_text(rng, 150), "aa", "rare"),
        (3001, generate_text(rng, 150), None, None),
    ]
    rows = clean + tabular + rejected + rare + edge_case_rows()
    docs_df = documents(spark, rows)
    classified_df = classify_by_rules(docs_df)

    actual = classified_df.collect()
    kept_ids, failed_ids = (
        {row.doc_id for row in actual if row[flag]} for flag in ("kept", "base_failed")
    )
    assert len(actual) == len(rows) and all(row.kept is not None for row in actual)
    assert kept_ids >= {row[0] for row in clean + tabular + rare}
    assert not kept_ids & {row[0] for row in rejected} and not kept_ids & failed_ids
    assert failed_ids == {2003, 2004, 9000, 9001, 9002, 9003, 9004}
    filtered_df = drop_rejected(docs_df, classified_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), classified_df.filter("kept").select("doc_id")
    )


def test_short_low_quality_text_is_rejected_and_short_prose_is_kept(spark):
    rng = Random(6)
    short = [(1000 + n, generate_text(rng, 10 + n), "aa", "s0") for n in range(20)]
    clean = [(n, generate_text(rng, 150), "aa", "s0") for n in range(150)] + short
    # Synthetic examples of symbol spam and repeated words.
    spam = (
        "Kalo&&& mitu$$$ rensa*** noki. Lomika$$$ tusa kino mika renlo sano tuki loren."
    )
    repeated_words = " ".join(
        word for word in "Kalo mitu rensa noki lomi".split() for _ in range(4)
    )
    low_quality = [(2000, spam, "aa", "s0"), (2001, repeated_words, "aa", "s0")]
    actual = classify_by_rules(documents(spark, clean + low_quality)).collect()

    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == {2000, 2001}


def test_empty_input_returns_no_rows(spark):
    assert classify_by_rules(documents(spark, [])).count() == 0
