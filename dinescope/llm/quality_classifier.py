"""Perplexity-based quality filtering with a language model trained on trusted text."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.steps import store, with_prefix_sum
from dinescope.llm.common.verdicts import row_key
from dinescope.llm.kneser_ney import KneserNey
from dinescope.operators.joins import lookup_join
from dinescope.sources.scratch import scratch_space

# Weight, in trusted documents, of the prior that each spread estimate is shrunk towards.
SPREAD_PRIOR_DOCS = 20
# Combined weight, in trusted documents, of all of a language's documents in its median. It offsets
# one or two atypical trusted texts, while three trusted texts outweigh any amount of low-quality text.
MEDIAN_PRIOR_DOCS = 3

# Minimum bytes counted per text against the training budget, which also caps the number of texts.
_MIN_BYTES_PER_DOC = 64
# Histogram bins per unit of log10 perplexity. Quantiles are exact for values rounded up to a bin.
_HISTOGRAM_RESOLUTION = 1000


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    percentile: int = 99,
    margin: float = 0.5,
    max_training_bytes: int = 12_000_000,
) -> DataFrame:
    """Mark each document as kept unless its perplexity exceeds the threshold for its language.

    `trusted_ids` lists the `doc_id` of known high-quality documents. A Kneser-Ney model is trained
    on a random sample of their distinct full texts, limited to about half of them and to
    `max_training_bytes`. All documents are then scored, and the held-out ones determine the
    thresholds. Every language uses the same formula: the median log perplexity plus `1 + margin`
    times a spread. The spread is the distance from the median to the `percentile` of the language's
    trusted documents. The fewer of those there are, the more it is shrunk towards the pooled spread
    of all languages' trusted documents. The median also comes from the trusted documents, with all
    of the language's documents added at a combined weight of `MEDIAN_PRIOR_DOCS`. In a language
    with no trusted documents, low-quality documents are therefore rejected only if they make up
    less than half of the total.

    Returns `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold`, `trained_on`, `kept` and
    `row_key` for each input row. Texts without words are rejected; all others are kept if there is
    no trusted text or no threshold. Texts are never truncated, and the threshold is inclusive. Null
    is treated as a separate language, null ids are never trusted, and duplicate rows get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    if not 50 <= percentile <= 100 or margin < 0:
        raise SetupError(
            "percentile must be from 50 to 100, and margin must not be negative"
        )
    with scratch_space(docs.sparkSession) as persist_result:
        language_key = F.struct("lang").alias("language")
        text_key = F.xxhash64("text").alias("text_key")
        keyed_docs = docs.select(
            "doc_id", language_key, row_key(docs), text_key, "text"
        )
        trusted_ids = store(
            trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
        )
        training_keys = F.broadcast(
            _sample_training_texts(keyed_docs, trusted_ids, max_training_bytes)
        )
        training_texts = (
            keyed_docs.join(training_keys, "text_key").select("text").distinct()
        )

        scores = (
            KneserNey.train(training_texts, order)
            .score(keyed_docs)
            .join(training_keys, "text_key", "left")
        )
        flag_defaults = {"trusted": False, "trained_on": False}
        scores = store(scores.join(trusted_ids, "doc_id", "left").fillna(flag_defaults))
        with_thresholds = lookup_join(
            scores, _compute_thresholds(scores, percentile, margin), "language", "left"
        )
        passes_filter = F.expr(
            "n_tokens > 1 AND coalesce(perplexity <= threshold, true)"
        ).alias("kept")
        output_columns = (
            "doc_id",
            "language.lang",
            "n_tokens",
            "perplexity",
            "threshold",
            "trained_on",
        )
        return persist_result(
            with_thresholds.select(*output_columns, passes_filter, "row_key")
        )


def _sample_training_texts(
    docs: DataFrame, trusted_ids: DataFrame, max_bytes: int
) -> DataFrame:
    """Sample trusted texts in hash order, up to a budget of `max_bytes`.

    Returns the `text_key` of at most `max_bytes / _MIN_BYTES_PER_DOC` texts.
    """
    byte_cost = (
        F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES_PER_DOC))
        .cast("bigint")
        .alias("charge")
    )
    train_split = docs.filter("text_key < 0 AND text != ''").select(
        "doc_id", "text_key", byte_cost
    )
    candidates = store(
        train_split.join(trusted_ids, "doc_id").select("text_key", "charge").distinct()
    )
    eligible = candidates.filter(F.col("charge") <= max_bytes)
    cumulative = with_prefix_sum(eligible, F.col("charge"), [], ["text_key"], "spent")
    sampled = cumulative.filter(F.col("spent") + F.col("charge") <= max_bytes)
    return store(sampled.select("text_key", F.lit(True).alias("trained_on")))


def _compute_thresholds(scores: DataFrame, percentile: int, margin: float) -> DataFrame:
    """Compute the perplexity threshold for each `language` from its held-out documents."""
    histogram = _build_histogram(scores.filter("n_tokens > 1 AND NOT trained_on"))
    deviation = F.col("surprise") - F.col("median")

    def estimate_spread(prior: Column) -> Column:
        observed_spread = F.percentile(deviation, percentile / 100, F.col("trusted"))
        num_trusted = F.sum("trusted")
        weighted_sum = (
            num_trusted * F.greatest(observed_spread, F.lit(0.0))
            + SPREAD_PRIOR_DOCS * prior
        )
        return weighted_sum / (num_trusted + SPREAD_PRIOR_DOCS)

    # The whole corpus may also have few trusted documents, so shrink the pooled spread towards that
    # of a normal distribution. Fit it to the documents below their language's median, since
    # low-quality text skews the upper side.
    normal_quantile = NormalDist().inv_cdf
    quartile_distance = F.percentile(
        F.when(deviation <= 0, -deviation), 0.5, F.col("docs")
    )
    normal_spread = (
        quartile_distance
        * normal_quantile(min(percentile / 100, 0.999))
        / normal_quantile(0.75)
    )
    pooled_spread = F.lit(histogram.agg(estimate_spread(normal_spread)).first()[0])

    log_threshold = F.min("median") + (1 + margin) * estimate_spread(pooled_spread)
    return store(
        histogram.groupBy("language").agg(
            F.pow(10, log_threshold / _HISTOGRAM_RESOLUTION).alias("threshold")
        )
    )


def _build_histogram(scores: DataFrame) -> DataFrame:
    """Build a log-perplexity histogram for each language.

    Returns the `docs` and `trusted` counts per `language` and `surprise` bin, with the language's
    weighted `median`. Regardless of its size, a language has at most `_HISTOGRAM_RESOLUTION` rows
    per order of magnitude of perplexity.
    """
    perplexity_bin = F.ceil(F.log10("perplexity") * _HISTOGRAM_RESOLUTION).alias(
        "surprise"
    )
    histogram = scores.groupBy("language", perplexity_bin).agg(
        F.count("*").alias("docs"), F.count_if("trusted").alias("trusted")
    )
    lang_window = Window.partitionBy("language")

    def sum_weights(window: Window) -> Column:
        doc_fraction = F.sum("docs").over(window) / F.sum("docs").over(lang_window)
        return F.sum("trusted").over(window) + MEDIAN_PRIOR_DOCS * doc_fraction

    with_cdf = histogram.withColumn(
        "reached",
        sum_weights(lang_window.orderBy("surprise")) / sum_weights(lang_window),
    )
    median = F.min(F.when(F.col("reached") >= 0.5, F.col("surprise"))).over(lang_window)
    return store(with_cdf.withColumn("median", median).drop("reached"))
