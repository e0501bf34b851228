"""Queries that run each corpus operator on a full table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.llm import mixing, packing, token_files
from dinescope.llm.common.texts import doc_id_bucket, resolve_tokenizer_path
from dinescope.llm.deleted_interpolation import score_corpus
from dinescope.llm.language_id import LanguageFilters
from dinescope.llm.near_duplicates import find_near_duplicates
from dinescope.llm.nearest_neighbours import build_index, search_index
from dinescope.llm.quality_classifier import classify_by_perplexity
from dinescope.llm.quality_rules import classify_by_rules
from dinescope.sources.scratch import new_scratch_path, scratch_space
from dinescope.sources.tables import read_table

SEQUENCE_TOKENS = 2048

# DuckDB reference query for `near_duplicate_groups`. Compares all documents that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 85 * (x.size + y.size - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the corpus."""
    return score_corpus(
        read_table(spark, sf_dir, "documents"), held_out=doc_id_bucket(10) == 0
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    with scratch_space(spark) as materialize:
        return materialize(
            search_index(build_index(embeddings), queries, k=20, skip_own_id=True)
        )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    classified = classify_by_rules(read_table(spark, sf_dir, "documents"))
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def perplexity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and filter result, using a model trained on trusted text."""
    docs = read_table(spark, sf_dir, "documents")
    classified = classify_by_perplexity(docs, trusted_documents(spark, sf_dir))
    return classified.select(
        "doc_id", "kept", "lang", "n_tokens", "perplexity", "threshold"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, shingle_words=3, percent=85).drop(
        "row_key", "group"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on 75% of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = doc_id_bucket(4).eqNullSafe(2)
    predictions = LanguageFilters.train(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of copies of each document in the training mix."""
    mix = training_mix(read_table(spark, sf_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return training_sequences(read_table(spark, sf_dir, "documents"))


def stored_token_digests(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return _with_checksum(token_files.read_documents(spark, output_dir))


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the `doc_id` of each document labelled good and never labelled poor or toxic."""
    is_trusted = F.expr("min(quality) = 1 AND coalesce(max(toxic), 0) = 0").alias(
        "trusted"
    )
    labelled = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(is_trusted)
    return labelled.filter("trusted").select("doc_id")


def training_mix(docs: DataFrame) -> DataFrame:
    """Resample to 150% of the word count, with round-robin source weights 3, 1, 2 and at most two copies."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights([3, 1, 2]), 1.5, max_copies=2
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents into sequences, replacing token ids with a checksum."""
    chunks = packing.tokenize_and_split(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, 0
    )
    return packing.pack_pieces(_with_checksum(chunks), SEQUENCE_TOKENS)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
