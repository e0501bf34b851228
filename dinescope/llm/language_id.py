"""Language identification with bit-sliced Bloom filters of character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.key_filter import build_bitset
from dinescope.llm.common.steps import store
from dinescope.llm.common.texts import Columns, map_texts
from dinescope.llm.kernels.letter_grams import (
    PROBES,
    LetterGrams,
    estimate_containment,
    false_positive_rates,
)
from dinescope.llm.kernels.runs import text_slices
from dinescope.sources.scratch import scratch_space
from dinescope.sources.tables import create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_CELLS_PER_GRAM = 16


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language, interleaved so that a cell holds a bitmask of languages."""

    languages: list[str]
    cells: np.ndarray
    order: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 4,
        dominance: float = 4.0,
        max_bytes: int = 32 << 20,
    ) -> "LanguageFilters":
        """Train the filters on the full `text` of every document with a `lang` label.

        An n-gram is added to a language's filter unless its relative frequency in another language
        is more than `dominance` times as high. This stops quotations and mislabeled documents from
        adding every n-gram to every language. The filters use at most `max_bytes`; extra n-grams
        raise the false-positive rate rather than being dropped. Null labels and texts without
        letters are ignored, and duplicate rows are counted separately.
        """
        if order < 1 or dominance < 1:
            raise SetupError("order and dominance must be at least 1")
        with scratch_space(docs.sparkSession):
            counts = store(_count_ngrams(docs.filter(F.col("lang").isNotNull()), order))
            totals = sorted(
                counts.groupBy("lang").sum("count").limit(MAX_LANGUAGES + 1).collect()
            )
            if len(totals) > MAX_LANGUAGES:
                raise SetupError(
                    f"lang has over {MAX_LANGUAGES} values; is it the right column?"
                )
            members = store(_members(counts, totals, dominance))
            return cls(
                [row.lang for row in totals],
                _build_language_filters(members, len(totals), max_bytes),
                order,
            )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language from its full text.

        Returns `doc_id`, `lang_pred`, `score` and `margin` for each input row. The prediction is
        the language whose filter contains the largest fraction of the text's n-grams, with ties
        broken in code point order. `score` is that fraction, from 0 to 1, and `margin` is its lead
        over the second-best language. Null texts and texts without letters get `und` with score 0,
        as do all texts if the model has no languages. Other columns are ignored, and empty input
        produces empty output.
        """
        broadcast_cells = docs.sparkSession.sparkContext.broadcast(self.cells)
        fp_rates = false_positive_rates(self.cells, len(self.languages))
        order = self.order
        labels = pa.array([UNDETERMINED, *self.languages])

        def predict_batch(texts: pa.Array) -> Columns:
            scores = np.full((len(texts), 2 + len(fp_rates)), -np.inf)
            if len(fp_rates):
                containment = estimate_containment(
                    LetterGrams.of(texts, order), broadcast_cells.value, fp_rates
                )
                scores[:, 1:-1] = np.nan_to_num(containment, nan=-np.inf)
            second_best, best = np.sort(scores.clip(0, 1), axis=1)[:, -2:].T
            return [labels.take(scores.argmax(axis=1)), best, best - second_best]

        utf8_docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        return map_texts(
            utf8_docs, predict_batch, "lang_pred string, score double, margin double"
        )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            labels = batch["lang"].dictionary_encode()
            for lang_index, lang in enumerate(labels.dictionary):
                texts = batch["text"].filter(labels.indices.to_numpy() == lang_index)
                counts = LetterGrams.of(texts, order).counts()
                yield from counts.append_column(
                    "lang", pa.repeat(lang, len(counts))
                ).to_batches()

    return (
        docs.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        .mapInArrow(count_batch_ngrams, "gram bigint, count bigint, lang string")
        .groupBy("gram", "lang")
        .agg(F.sum("count").alias("count"))
    )


def _members(
    counts: DataFrame, totals: list[tuple[str, int]], dominance: float
) -> DataFrame:
    """Return the pairs of `gram` and `language` index to insert into the filters."""
    indexed_totals = [
        (lang, total, index) for index, (lang, total) in enumerate(totals)
    ]
    languages = create_local_dataframe(
        counts.sparkSession, indexed_totals, "lang string, total long, language int"
    )
    frequency = F.col("count") / F.col("total")
    return (
        counts.join(F.broadcast(languages), "lang")
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency * dominance >= F.col("highest"))
        .select("gram", "language")
    )


def _build_language_filters(
    members: DataFrame, num_languages: int, max_bytes: int
) -> np.ndarray:
    """Build the filter cells, setting the bits that `language_masks` probes.

    The filters are sized for the language with the most n-grams, up to `max_bytes`.
    """
    (max_ngrams,) = members.groupBy("language").count().agg(F.max("count")).first()
    mask_bytes = max(1, -(-num_languages // 8))
    num_cells = 8 * max(
        1, min((max_ngrams or 0) * _CELLS_PER_GRAM, max_bytes // mask_bytes) // 8
    )
    cell_index_sql = f"((gram & 4294967295) + probe * (shiftrightunsigned(gram, 32) | 1)) % {num_cells}"
    bit_positions = members.withColumn(
        "probe", F.explode(F.lit(list(range(PROBES))))
    ).selectExpr(f"{cell_index_sql} * {8 * mask_bytes} + language AS bit")
    word_index = F.shiftright("bit", 6)
    bitmask = F.expr("shiftleft(1L, int(bit & 63))")
    bitset = build_bitset(
        bit_positions, word_index, bitmask, num_cells * mask_bytes // 8
    )
    return bitset.view(np.uint8).reshape(num_cells, mask_bytes)
