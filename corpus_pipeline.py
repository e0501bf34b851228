"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return documents. Every stage
processes text without truncation, treats a null language or source as a regular value, and returns
empty output for empty input. Extra columns, regardless of name, pass through to the last stage.
"""

from pyspark.sql import DataFrame, SparkSession

from dinescope.cli import main
from dinescope.llm.common.steps import store
from dinescope.llm.common.verdicts import drop_rejected
from dinescope.llm.mixing import emit_copies
from dinescope.llm.near_duplicates import find_near_duplicates, deduplicate_by_group
from dinescope.llm.quality_classifier import classify_by_perplexity
from dinescope.llm.quality_rules import classify_by_rules
from dinescope.llm.queries import training_mix, training_sequences, trusted_documents
from dinescope.sources.scratch import scratch_space
from dinescope.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, and outliers within their language and source.

    Documents exactly at a threshold are kept. Duplicate rows are kept or dropped together, and rows
    with a null or non-unique id are each evaluated on their own text.
    """
    return drop_rejected(docs, classify_by_rules(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no words or with high perplexity under a model trained on trusted documents.

    Documents exactly at the threshold are kept, and duplicate rows are kept or dropped together.
    Rows with a null id are scored but never included in the trusted set.
    """
    return drop_rejected(
        docs, classify_by_perplexity(docs, trusted_documents(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity over five-word shingles, keeping the lowest id per group.

    Null and blank texts never match, so they are kept. Duplicate rows are reduced to one, and a
    null id is kept only if its group has no non-null id.
    """
    return deduplicate_by_group(
        docs, find_near_duplicates(docs, shingle_words=5, percent=80)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight; copies keep the original id.

    Null and blank texts count as zero words but are sampled normally, as is each duplicate row.
    Documents of equal size are sampled in order of their id hash.
    """
    return emit_copies(docs, training_mix(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each chunk a position in a sequence.

    A null or empty text yields one chunk containing the end-of-text token. Rows with a null id are
    packed normally, and chunks of equal length are ordered by id.
    """
    return training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the directory's `documents` table, writing each result as Parquet.

    Extra columns pass through to the last stage, and empty input produces empty output.
    """
    with scratch_space(spark) as persist_result:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
        return persist_result(docs)


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run}))
