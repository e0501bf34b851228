"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored as a DataFrame.

Training joins tables of n-gram, continuation and context counts, then collapses the recursion into
one weight per n-gram (Heafield, Koehn and Lavie, EMNLP 2012): the n-gram's gain over the backed-off
log probability, plus its backoff weight as a context for the next token. A text's log probability
is then exactly the sum of its n-gram weights, so scoring needs only a join and an aggregation.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.key_filter import build_bloom_filter
from dinescope.llm.common.steps import shuffle_cleanup, get_shuffle_partitions, store
from dinescope.llm.common.texts import Columns, map_texts
from dinescope.llm.kernels.hashing import START, ngram_keys, lag_within_runs, token_keys
from dinescope.llm.kernels.runs import places, sum_runs, text_slices, to_list
from dinescope.operators.joins import lookup_join, union_all
from dinescope.sources.scratch import scratch_space

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are fixed-point log10 values in millionths, so sums do not depend on aggregation order.
_UNIT = 1_000_000
_EMPTY_CONTEXT = 0
# Number of 12-byte slots in the broadcast lookup table of the most frequent n-grams.
_HOT_SLOTS = 1 << 20
# Shards are joined in this many passes, so only part of the shuffle data is on disk at a time.
_WAVES = 2


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, 1))
    discounts = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """An n-gram model. `weights` holds each `gram`, its `weight` and its raw count (`seen`).

    `per_token` is added to the log10 probability once per token, and `per_text` once per text.
    Tokens are the words, with A-Z lowercased, plus one end token. All out-of-vocabulary words are
    treated as a single extra vocabulary entry.
    """

    order: int
    weights: DataFrame
    per_token: float
    per_text: float

    @classmethod
    def train(cls, df: DataFrame, order: int = 3) -> "KneserNey":
        """Train an unpruned model on the `text` column. Null texts are treated as empty."""
        if order < 1:
            raise SetupError("order must be at least 1")
        with scratch_space(df.sparkSession) as persist_result:
            count_dfs = _adjusted_counts(df, order)
            uniform_prob = 1 / (count_dfs[0].count() + 1)
            terms, smoothed_df = [], None
            for grams_df in count_dfs:
                smoothed_df, contexts_df = _interpolate(
                    grams_df, smoothed_df, uniform_prob
                )
                terms.append(smoothed_df.selectExpr("gram", "gain AS factor", "seen"))
                terms.append(
                    contexts_df.selectExpr("context gram", "backoff factor", "0L seen")
                )
            weight = (
                F.round(F.sum(F.log10("factor")) * _UNIT).cast("int").alias("weight")
            )
            combined_df = (
                union_all(terms)
                .groupBy("gram")
                .agg(weight, F.max("seen").alias("seen"))
            )
            with shuffle_cleanup(df.sparkSession):
                weights_df = persist_result(combined_df)
        is_sentinel = F.col("gram").isin(_EMPTY_CONTEXT, int(START))
        sentinel_weights = dict(weights_df.filter(is_sentinel).drop("seen").collect())
        per_token = (
            math.log10(uniform_prob) + sentinel_weights.get(_EMPTY_CONTEXT, 0) / _UNIT
        )
        return cls(
            order, weights_df, per_token, sentinel_weights.get(int(START), 0) / _UNIT
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `n_tokens`, `log10_probability` and `perplexity`.

        The input n-grams are joined to the model weights one shard at a time. Two fixed-size
        broadcasts reduce the join's size and skew: a lookup table of hot n-gram weights, and a
        Bloom filter that drops n-grams missing from the model.
        """
        order = self.order
        might_contain = build_bloom_filter(self.weights, F.col("gram"))
        hot_broadcast = df.sparkSession.sparkContext.broadcast(self._hot_table())

        def lookup_hot_weights(texts: pa.Array) -> Columns:
            tokens, lengths = token_keys(texts)
            is_valid = places(lengths)[:, None] >= np.arange(order) - 1
            grams = np.column_stack([*ngram_keys(tokens, lengths, order)])[
                is_valid
            ].view(np.int64)
            sizes = sum_runs(is_valid.ravel(), lengths * order)
            (hot_grams, hot_weights), slots = hot_broadcast.value, grams % _HOT_SLOTS
            is_hot = hot_grams[slots] == grams
            needs_join = ~is_hot & might_contain(grams)
            join_keys = to_list(grams[needs_join], sum_runs(needs_join, sizes))
            return [lengths, sum_runs(hot_weights[slots] * is_hot, sizes), join_keys]

        with scratch_space(df.sparkSession) as persist_result:
            partial_df = map_texts(
                df,
                lookup_hot_weights,
                "n_tokens bigint, _hot bigint, _rest array<bigint>",
            )
            partial_df = store(
                partial_df.withColumn("_row", F.monotonically_increasing_id())
            )
            grams_df = partial_df.select("_row", F.explode("_rest").alias("gram"))
            shard_sums_df = union_all(
                self._join_wave(grams_df, shard) for shard in range(_WAVES)
            )
            sums_df = shard_sums_df.groupBy("_row").agg(
                F.sum("weight").alias("_joined")
            )

            weight_sum = (F.col("_hot") + F.coalesce("_joined", F.lit(0))) / _UNIT
            log_prob = weight_sum + F.col("n_tokens") * self.per_token + self.per_text
            return persist_result(
                partial_df.join(sums_df, "_row", "left").select(
                    *df.drop("text").columns,
                    "n_tokens",
                    log_prob.alias("log10_probability"),
                    F.pow(10, -log_prob / F.col("n_tokens")).alias("perplexity"),
                )
            )

    def _join_wave(self, grams_df: DataFrame, shard: int) -> DataFrame:
        in_shard = F.pmod("gram", F.lit(_WAVES)) == shard
        joined_df = lookup_join(
            grams_df.filter(in_shard), self.weights.filter(in_shard), "gram"
        )
        return store(joined_df.groupBy("_row").agg(F.sum("weight").alias("weight")))

    def _hot_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and weight of the most frequent repeated n-gram in each hash slot."""
        top_grams = (
            self.weights.filter("seen > 1")
            .groupBy(F.pmod("gram", F.lit(_HOT_SLOTS)))
            .agg(F.max(F.struct("seen", "gram", "weight")).alias("top"))
            .select("top.gram", "top.weight")
            .toArrow()
        )
        grams = np.zeros(_HOT_SLOTS, np.int64)
        weights = np.zeros(_HOT_SLOTS, np.int32)
        slots = top_grams["gram"].to_numpy() % _HOT_SLOTS
        grams[slots], weights[slots] = top_grams["gram"], top_grams["weight"]
        return grams, weights


def _adjusted_counts(df: DataFrame, order: int) -> list[DataFrame]:
    """Return a DataFrame of `gram`, `context`, `suffix`, `count` and `seen` for each order from 1.

    `seen` is the raw count. Below the highest order, `count` is the continuation count: the number
    of distinct words that precede the n-gram. N-grams beginning with the start token keep their raw
    count, since nothing can precede them.
    """
    names = [
        f"{prefix}{n}" for n in range(1, order + 1) for prefix in ("context", "gram")
    ]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, lengths = token_keys(batch["text"])
            columns = [np.full_like(tokens, _EMPTY_CONTEXT)]
            for keys in ngram_keys(tokens, lengths, order):
                columns += [keys, lag_within_runs(keys, lengths, START)]
            yield pa.record_batch(
                [keys.view(np.int64) for keys in columns[:-1]], names=names
            )

    texts_df = df.select("text").repartition(get_shuffle_partitions(df.sparkSession))
    grams_df = texts_df.mapInArrow(
        extract_ngrams, ", ".join(f"{name} bigint" for name in names)
    )
    grams_df = grams_df.withColumns({"share": F.lit(1), "seen": F.lit(1)})
    count_dfs = []
    for n in range(order, 0, -1):
        agg_exprs = (F.sum("share").alias("count"), F.sum("seen").alias("seen"))
        grams_df = store(grams_df.groupBy(*names[: 2 * n]).agg(*agg_exprs))
        gram = F.col(f"gram{n}")
        suffix = F.col(f"gram{n - 1}" if n > 1 else "context1")
        keys = (
            gram.alias("gram"),
            F.col(f"context{n}").alias("context"),
            suffix.alias("suffix"),
        )
        count_dfs.insert(
            0, grams_df.filter(gram != suffix).select(*keys, "count", "seen")
        )
        grams_df = grams_df.withColumn(
            "share", F.when(gram != suffix, 1).otherwise(F.col("count"))
        )
    return count_dfs


def _interpolate(
    df: DataFrame, lower_order_df: DataFrame | None, uniform_prob: float
) -> tuple[DataFrame, DataFrame]:
    """Interpolate one order with the smoothed order below it, or `uniform_prob` for unigrams.

    Returns each n-gram's `probability` and `gain` over backing off, and each context's `backoff`.
    Adaptive query execution splits join partitions skewed by very common contexts and suffixes.
    """
    count = F.col("count")
    discounts = estimate_discounts(
        df.agg(*(F.count_if(count == k) for k in (1, 2, 3, 4))).first()
    )
    discount = F.lit(list(discounts))[F.least(count, F.lit(3)) - 1]
    contexts_df = store(
        df.groupBy("context").agg(
            F.sum(count).alias("total"),
            (F.sum(discount) / F.sum(count)).alias("backoff"),
        )
    )
    if lower_order_df is None:
        df = df.withColumn("lower", F.lit(uniform_prob))
    else:
        df = df.join(
            lower_order_df.selectExpr("gram AS suffix", "probability AS lower"),
            "suffix",
        )
    backoff_prob = F.col("backoff") * F.col("lower")
    probability = (count - discount) / F.col("total") + backoff_prob
    smoothed_df = df.join(contexts_df, "context").select(
        "gram",
        "seen",
        probability.alias("probability"),
        (probability / backoff_prob).alias("gain"),
    )
    return store(smoothed_df), contexts_df
