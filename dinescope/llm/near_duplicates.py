"""Near-duplicate detection using a chosen-path similarity join on MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.chosen_path import find_candidate_groups
from dinescope.llm.common.key_filter import build_bloom_filter
from dinescope.llm.common.steps import shuffle_cleanup, store
from dinescope.llm.common.texts import Columns, map_texts
from dinescope.llm.common.verdicts import keyed, row_key
from dinescope.llm.exact_links import find_exact_links
from dinescope.llm.kernels.hashing import shingle_sets
from dinescope.llm.kernels.minwise import minhash_signatures, build_sketches
from dinescope.llm.kernels.runs import text_slices
from dinescope.operators.components import connected_components
from dinescope.operators.geometry import to_lists
from dinescope.operators.joins import lookup_join
from dinescope.sources.scratch import scratch_space

_SUMMARY_SCHEMA = "set_id binary, rank bigint, size bigint, signature array<int>, sketch array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.999,
    leaf_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least `percent` percent.

    Each document is represented by its set of `shingle_words`-word shingles, with A-Z lowercased.
    A shorter document forms a single shingle. Identical sets are deduplicated first. Other similar
    pairs are found with probability at least `recall` and verified against the full sets of 64-bit
    shingle hashes. Tree nodes with up to `leaf_size` sets are compared exhaustively.

    Returns, for each input row, `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component), `kept` (whether the row has that id), and the `row_key` and `group`
    required by `deduplicate_by_group`. Null texts and texts without words never match. Texts are
    never truncated. `component_id` is null only if all ids in the group are null, and rows that
    share an id are each matched on their own text. Other columns are ignored, and empty input
    produces empty output.
    """
    if (
        shingle_words < 1
        or leaf_size < 2
        or not 50 <= percent <= 100
        or not 0 < recall < 1
    ):
        raise SetupError(
            "need shingle_words >= 1, leaf_size >= 2, percent 50 to 100, recall < 1"
        )
    with scratch_space(docs.sparkSession) as persist_result:
        texts = docs.select(row_key(docs), "text")
        row_sets, distinct_sets = _rows_and_sets(texts, shingle_words)
        candidate_groups = find_candidate_groups(
            distinct_sets, percent / 100, recall, leaf_size, seed
        )
        shingles = _load_shingle_sets(texts, candidate_groups, shingle_words)
        edges = find_exact_links(
            candidate_groups.drop("row_key"), shingles, percent, leaf_size
        )
        return persist_result(
            _assign_group_ids(
                row_sets, connected_components(edges).toDF("set_id", "component")
            )
        )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return exactly one document per group, with all its columns, even if rows are duplicated."""
    representative_keys = (
        groups.filter("kept").groupBy("group").agg(F.min("row_key").alias("row_key"))
    )
    distinct_docs = keyed(docs).dropDuplicates(["row_key"])
    return distinct_docs.join(representative_keys, "row_key", "left_semi").select(
        "doc.*"
    )


def _rows_and_sets(texts: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Return each row's `set_id` and `size`, and each distinct set's summary with one `row_key`."""
    with scratch_space(texts.sparkSession) as persist_result, shuffle_cleanup(
        texts.sparkSession
    ):
        summaries = store(
            map_texts(
                texts, lambda batch: _summarize(batch, shingle_words), _SUMMARY_SCHEMA
            )
        )
        distinct_sets = summaries.filter("size > 0").dropDuplicates(["set_id"])
        return persist_result(
            summaries.select("row_key", "set_id", "size")
        ), persist_result(distinct_sets)


def _set_ids(sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(hashes) for hashes in sets]


def _summarize(texts: pa.Array, shingle_words: int) -> Columns:
    """Compute the `_SUMMARY_SCHEMA` columns. `rank` is an integer that sorts like `set_id`."""
    sets = shingle_sets(texts, shingle_words)
    set_ids = _set_ids(sets)
    signatures = minhash_signatures(sets)
    ranks = [int.from_bytes(set_id[:8]) - (1 << 63) for set_id in set_ids]
    sizes = [len(hashes) for hashes in sets]
    matrices = (signatures.view(np.int32), build_sketches(signatures))
    return [*map(pa.array, (set_ids, ranks, sizes)), *map(to_lists, matrices)]


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the candidates' `shingles`, rescanning the input to avoid shuffling text.

    The result may include a few extra sets due to Bloom filter false positives.
    """
    key_hash = F.xxhash64("row_key")
    might_contain = build_bloom_filter(candidates, key_hash)

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered_batches = (
            batch.filter(might_contain(batch["key"].to_numpy())) for batch in batches
        )
        for batch in text_slices(filtered_batches):
            sets = shingle_sets(batch["text"], shingle_words)
            shingles = [hashes.tobytes() for hashes in sets]
            yield pa.record_batch({"set_id": _set_ids(sets), "shingles": shingles})

    keyed_texts = texts.select(key_hash.alias("key"), "text")
    shingles_df = keyed_texts.mapInArrow(
        compute_shingles, "set_id binary, shingles binary"
    )
    return store(shingles_df.dropDuplicates(["set_id"]))


def _assign_group_ids(row_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Label each row with its group's smallest id. A row without shingles forms its own group."""
    singleton_key = F.when(F.col("size") == 0, F.col("row_key")).alias("alone")
    group_key = F.struct(
        F.coalesce("component", "set_id").alias("sets"), singleton_key
    ).alias("group")
    with_components = lookup_join(row_sets, components, "set_id", "left")
    with_groups = with_components.select(
        "row_key.doc_id", F.col("size").alias("n_shingles"), "row_key", group_key
    )
    group_stats = with_groups.groupBy("group").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("n")
    )
    labelled = lookup_join(
        with_groups, store(group_stats.filter("n > 1")), "group", "left"
    ).withColumn("component_id", F.coalesce("smallest", "doc_id"))
    is_representative = F.expr("doc_id <=> component_id").alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_representative, "row_key", "group"
    )
