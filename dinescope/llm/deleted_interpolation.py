"""Score a corpus with an n-gram model trained on it and smoothed by deleted interpolation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.count_exchange import (
    DELETED,
    RETAINED,
    UNCOUNTED,
    Block,
    exchange_counts,
    build_token_blocks,
)
from dinescope.llm.kernels.interpolation import (
    component_probabilities,
    uniform_weights,
    fit_weights,
    held_out_counts,
    mixture_probabilities,
)
from dinescope.llm.kernels.runs import sum_runs, to_list
from dinescope.sources.scratch import scratch_space

MAX_ORDER = 5
# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_corpus(
    docs: DataFrame, held_out: Column, order: int = 3, deleted_fraction: float = 0.1
) -> DataFrame:
    """Train on the documents that are not `held_out`, and score every document.

    Tokens are the words, with A-Z lower-cased, plus one end token. Mixture weights are fitted by
    expectation-maximisation on a `deleted_fraction` of the training documents, using counts from
    the rest. Scoring then uses counts from all training documents; no n-gram is pruned.

    Returns one row per input row, with `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (log10 probability under add-0.1 unigrams), `score`
    (log10 probability under the model) and `perplexity`.

    A null or empty text yields only the end token, and a null `held_out` is treated as false. Texts
    are never truncated. Duplicate rows are each counted and scored. Without training text, every
    token has probability 1. Other columns are ignored, and empty input gives empty output. Words
    and n-grams are identified by 64-bit hashes.
    """
    with scratch_space(docs.sparkSession) as persist_result:
        corpus = CountedCorpus.of(docs, held_out, order, deleted_fraction)
        scores = corpus.scores(corpus.learn_weights())
        return persist_result(
            scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )


@dataclass(frozen=True)
class CountedCorpus:
    """A corpus stored as token blocks, with the training count of each of its n-grams.

    `documents` and `tokens` are totals by role, and `types` is the vocabulary size.
    """

    blocks: DataFrame
    answers: DataFrame
    order: int
    documents: list[int]
    tokens: list[int]
    types: int

    @classmethod
    def of(
        cls, docs: DataFrame, held_out: Column, order: int, deleted_fraction: float
    ) -> "CountedCorpus":
        if not 1 <= order <= MAX_ORDER or not 0 < deleted_fraction < 1:
            raise SetupError(
                f"order must be 1 to {MAX_ORDER}, and deleted_share between 0 and 1"
            )
        doc_id = F.col("doc_id").cast("bigint")
        is_deleted = F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) < deleted_fraction * (
            1 << 20
        )
        role = F.when(held_out, UNCOUNTED).when(is_deleted, DELETED).otherwise(RETAINED)
        blocks = build_token_blocks(docs.select(doc_id, role.alias("role"), "text"))

        doc_counts, token_counts = [0, 0, 0], [0, 0, 0]
        for row in blocks.groupBy("role").sum("documents", "tokens").collect():
            _, doc_counts[row.role], token_counts[row.role] = row
        responses = exchange_counts(blocks, order, sum(token_counts))
        (vocab_size,) = responses.filter("order = 1").agg(F.sum("types")).first()
        return cls(blocks, responses, order, doc_counts, token_counts, vocab_size or 0)

    def learn_weights(self) -> np.ndarray:
        """Fit one row of mixture weights per bucket: uniform, unigram, bigram and so on.

        Each bucket is fitted in a single task, on a number of patterns that is independent of
        corpus size. Buckets with no tokens from the deleted split keep uniform weights.
        """
        order = self.order
        weights = uniform_weights(self.order)
        retained_stats = self.documents[RETAINED], self.tokens[RETAINED], self.types

        def count_patterns(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.from_row(row)
            components = component_probabilities(
                block.counts(responses, "retained", order),
                block.lengths,
                *retained_stats,
            )
            bucket, pattern, sums = held_out_counts(*components)
            sums = to_list(sums.ravel(), np.full(len(sums), order + 2))
            return pa.table({"bucket": bucket, "pattern": pattern, "sums": sums})

        def fit_bucket(key: tuple[pa.Scalar], patterns: pa.Table) -> pa.Table:
            sums = (
                patterns.sort_by("pattern")["sums"]
                .combine_chunks()
                .flatten()
                .to_numpy()
            )
            sums = sums.reshape(-1, order + 2)
            bucket = key[0].as_py()
            fitted_weights = fit_weights(
                sums[:, 0], sums[:, 1:] / sums[:, :1], uniform_weights(order)[bucket]
            )
            return pa.table({"bucket": [bucket], "weights": [fitted_weights]})

        elementwise_sum = F.array(
            *(F.sum(F.col("sums")[index]) for index in range(order + 2))
        )
        bucket_weights = (
            self._with_answers(F.col("role") == DELETED)
            .applyInArrow(
                count_patterns, "bucket bigint, pattern bigint, sums array<double>"
            )
            .groupBy("bucket", "pattern")
            .agg(elementwise_sum.alias("sums"))
            .groupBy("bucket")
            .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
        )
        for bucket, fitted_weights in bucket_weights.collect():
            weights[bucket] = fitted_weights
        return weights

    def scores(self, weights: np.ndarray) -> DataFrame:
        order, vocab_size = self.order, self.types
        num_docs = self.documents[RETAINED] + self.documents[DELETED]
        num_tokens = self.tokens[RETAINED] + self.tokens[DELETED]

        def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.from_row(row)
            counts = block.counts(responses, "counts", order)
            lengths = block.lengths
            base_probs = (counts[0] + BASE_PSEUDO_COUNT) / (
                num_tokens + BASE_PSEUDO_COUNT * (vocab_size + 1)
            )
            model_probs = mixture_probabilities(
                *component_probabilities(
                    counts, lengths, num_docs, num_tokens, vocab_size
                ),
                weights,
            )
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "held_out": np.full(len(lengths), block.role == UNCOUNTED),
                    "n_tokens": lengths,
                    "n_known": sum_runs(counts[0] > 0, lengths),
                    "train_tokens": np.full(len(lengths), num_tokens),
                    "base_score": sum_runs(np.log10(base_probs), lengths),
                    "score": sum_runs(np.log10(model_probs), lengths),
                }
            )

        return self._with_answers(F.lit(True)).applyInArrow(score_block, _SCORES_SCHEMA)

    def _with_answers(self, condition: Column):
        blocks, responses = (df.filter(condition) for df in (self.blocks, self.answers))
        return blocks.groupBy("block").cogroup(responses.groupBy("block"))
