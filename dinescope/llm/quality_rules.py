"""Filtering out documents whose statistics are outliers for their language and source.

Only DataFrame and SQL functions are used; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.steps import store
from dinescope.llm.common.verdicts import row_key
from dinescope.llm.robust_covariance import (
    chi_squared_quantile,
    estimated_covariance,
    fit_mcd,
    with_distance,
)
from dinescope.llm.text_statistics import text_statistics
from dinescope.operators.joins import lookup_join
from dinescope.sources.scratch import scratch_space

BASE_RULES_FAILED_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Maps each variance-stabilized statistic to a tolerance: the variation that is normal in any prose.
# The tolerance is added to the cohort's observed spread.
STATISTICS = {
    "ln(word_chars / n_words)": 0.03,
    "ln(n_distinct_words) / ln(n_words)": 0.015,
    "ln(n_words / n_lines)": 1.0,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

# Sampling variance of each statistic, in `STATISTICS` order, for a text of the given length drawn
# from a cohort with the given `centre`.
SAMPLING_VARIANCES = (
    # Word lengths have a standard deviation of about half their mean.
    "0.25D / n_words",
    # Binomial: at the centre, the fraction of distinct words is n_words ^ (centre - 1).
    "(pow(n_words, 1 - centre[1]) - 1) / (n_words * pow(ln(n_words), 2))",
    # Poisson: the reciprocal of the expected line count, which is at least one.
    "least(exp(centre[2]) / n_words, 1D)",
    # The square root of a Poisson count has a variance of about 1/4, or the mean count if smaller.
    "least(pow(centre[3], 2), 0.25D / word_chars)",
    "least(pow(centre[4], 2), 0.25D / word_chars)",
    "least(pow(centre[5], 2), 0.25D / n_lines)",
    # Repeated words occur in groups of ten: an n-gram and its duplicate.
    "least(pow(centre[6], 2), 10 * 0.25D / n_words)",
)


def classify_by_rules(
    docs: DataFrame,
    support: float = 0.75,
    significance: float = 1e-4,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Mark each document as kept if it passes the base rules and is not an outlier in its cohort.

    The base rules require at least ten words, with at most 20% of them in repeated n-grams. A
    minimum covariance determinant (MCD) estimate is fitted per language and source on the
    `STATISTICS` of all passing documents. It is robust to an outlier fraction of up to
    `1 - support`. A document is an outlier if its squared Mahalanobis distance exceeds the
    chi-squared quantile for `significance`. Cohorts with fewer than `min_cohort_size` documents
    fall back to the language-level estimate, and then to the corpus-level estimate.

    Short texts have noisier statistics, so the `SAMPLING_VARIANCES` for each document's length are
    added to the diagonal of the estimated covariance before its distance is computed.

    Returns `doc_id`, the counts from `text_statistics`, `base_failed`, `distance` (null if the base
    rules fail), `kept` and `row_key` for each input row. Texts are never truncated. Null and empty
    texts fail the base rules, null is treated as a separate language or source, and duplicate rows
    are counted separately. Other columns are ignored, and empty input produces empty output.
    """
    if not 0.5 <= support < 1 or not 0 < significance < 1:
        raise SetupError(
            "support must be from 0.5 to below 1, and significance between 0 and 1"
        )
    with scratch_space(docs.sparkSession) as persist_result:
        group_key = F.struct("lang", "source").alias("kind")
        counts = store(
            text_statistics(docs.select("doc_id", row_key(docs), group_key, "text"))
        )
        features = counts.withColumn(
            "base_failed", F.expr(BASE_RULES_FAILED_SQL)
        ).withColumn(
            "x", F.when(~F.col("base_failed"), F.array(*map(F.expr, STATISTICS)))
        )
        valid_features = store(features.filter("NOT base_failed").select("kind", "x"))
        estimates = _estimates_by_kind(valid_features, support, min_cohort_size)

        max_distance = chi_squared_quantile(1 - significance, len(STATISTICS)) ** 0.5
        with_estimates = lookup_join(features, estimates, "kind", "left")
        scored = with_distance(with_estimates, SAMPLING_VARIANCES).select(
            *counts.drop("kind").columns, "base_failed", "distance"
        )
        return persist_result(
            scored.withColumn(
                "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)
            )
        )


def _estimates_by_kind(
    features: DataFrame, support: float, min_cohort_size: int
) -> DataFrame:
    """Return an MCD estimate per language and source, from the narrowest large enough cohort."""
    memberships = store(
        features.groupBy("kind").count().withColumn("cohort", F.explode(_cohorts()))
    )
    cohort_sizes = store(
        memberships.groupBy("cohort").agg(F.sum("count").alias("size"))
    )
    selected_cohorts = store(
        lookup_join(memberships, cohort_sizes, "cohort")
        .filter((F.col("size") >= min_cohort_size) | (F.col("cohort.breadth") == 2))
        .groupBy("kind")
        .agg(F.min("cohort").alias("cohort"))
    )
    cohort_features = lookup_join(
        features.select(F.explode(_cohorts()).alias("cohort"), "x"),
        selected_cohorts.select("cohort"),
        "cohort",
        "left_semi",
    )
    estimates = fit_mcd(store(cohort_features), list(STATISTICS.values()), support)
    covariance = estimated_covariance(len(STATISTICS)).alias("covariance")
    return store(
        lookup_join(selected_cohorts, estimates, "cohort").select(
            "kind", "centre", covariance
        )
    )


def _cohorts() -> Column:
    """Return the cohorts for a `kind`: language and source, language only, and the whole corpus."""
    lang = F.col("kind.lang")
    source = F.col("kind.source")
    wildcard = F.lit(None)
    rollup_keys = [(lang, source), (lang, wildcard), (wildcard, wildcard)]
    return F.array(
        *(
            F.struct(
                F.lit(level).alias("breadth"),
                lang.alias("lang"),
                source.alias("source"),
            )
            for level, (lang, source) in enumerate(rollup_keys)
        )
    )
