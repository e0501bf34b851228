"""Mixing sources to target weights by systematic sampling (Madow, 1949)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.steps import store, with_prefix_sum
from dinescope.llm.common.texts import WORD_PATTERN
from dinescope.llm.common.verdicts import keyed, row_key
from dinescope.operators.joins import lookup_join
from dinescope.sources.scratch import scratch_space
from dinescope.sources.tables import create_local_dataframe

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copy counts are summed in fixed point, so the sums are exact and order-independent.
_FIXED_POINT_SCALE = 1 << 40


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in `weights`, falling back to `default`."""
    _validate_weights([*weights.values(), default])

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_dataframe(
            sources.sparkSession, [*weights.items()], "name string, given double"
        )
        joined = sources.join(
            F.broadcast(weights_df), F.expr("source <=> name"), "left"
        )
        return joined.select(
            *sources.columns, F.coalesce("given", F.lit(default)).alias("weight")
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles `weights` over the sources in code point order, nulls last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(
            sources, F.lit(1), [], [F.asc_nulls_last("source")], "rank"
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("rank") % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of `total_share` times the corpus word count.

    The word budget is split across sources by weight. Each source is capped at `max_copies` times
    its own size, and the excess is redistributed to the others by weight. A document's expected
    copy count is its source's target divided by its source's size. These counts are accumulated
    within each source and shifted by a single random offset, and a document is sampled once for
    each integer in its interval. Documents are ordered by size, so each source deviates from its
    target by less than the size of its longest document.

    Returns `doc_id`, `source`, `size` (word count), `row_key`, `source_size`, `target`,
    `expected_copies`, `copies` and `taken` (word count across all copies) for each input row. The
    result is deterministic for a given seed, regardless of partitioning. Texts are never truncated,
    and ties in size are broken by a hash of the id. A null text has size 0, null is treated as a
    separate source, a source without words gets target 0, and duplicate rows are sampled
    separately. Other columns are ignored, and empty input produces empty output.
    """
    if total_share < 0 or max_copies < 1:
        raise SetupError(
            "total_share must not be negative and max_copies must be at least 1"
        )
    with scratch_space(docs.sparkSession) as persist_result:
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("bigint")
        doc_sizes = store(
            docs.select("doc_id", "source", word_count.alias("size"), row_key(docs))
        )
        source_sizes = store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = _with_targets(store(weighting(source_sizes)), total_share, max_copies)

        stratum = F.struct("source").alias("stratum")
        expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        sampling_plan = lookup_join(
            doc_sizes.select("*", stratum),
            targets.select(
                stratum,
                "source_size",
                "target",
                expected_copies.alias("expected_copies"),
            ),
            "stratum",
        )
        sampled = _with_copies(sampling_plan.drop("stratum"), seed)
        return persist_result(
            sampled.withColumn("taken", F.col("copies") * F.col("size"))
        )


def emit_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to its copy count in `mix`.

    Rows with the same id, text, language and source are all emitted as copies of one such row.
    """
    copy_counts = (
        mix.groupBy("row_key").agg(F.sum("copies").alias("copies")).filter("copies > 0")
    )
    sampled_docs = keyed(docs).dropDuplicates(["row_key"]).join(copy_counts, "row_key")
    return sampled_docs.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc.*"
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise SetupError("weights must be given, finite and not negative")


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add each source's `target` word count using the water-filling algorithm.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * level)
        remaining_words = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(max_words, weight * level))
        level = next_level


def _with_copies(sampling_plan: DataFrame, seed: int) -> DataFrame:
    interval_width = F.round(F.col("expected_copies") * _FIXED_POINT_SCALE).cast(
        "decimal(26, 0)"
    )
    sort_keys = ["size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    cumulative = with_prefix_sum(
        sampling_plan.withColumn("stretch", interval_width),
        F.col("stretch"),
        ["source"],
        sort_keys,
        "before",
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_FIXED_POINT_SCALE))
    copy_count = F.expr(
        f"(shifted + stretch) div {_FIXED_POINT_SCALE} - shifted div {_FIXED_POINT_SCALE}"
    )
    shifted = cumulative.withColumn("shifted", F.col("before") + offset)
    return shifted.select(
        *sampling_plan.columns, copy_count.cast("int").alias("copies")
    )
