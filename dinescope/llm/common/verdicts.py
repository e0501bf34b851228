"""Filter documents by an operator's keep or reject verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.operators.joins import lookup_join
from dinescope.sources.scratch import materialize

_ROW_KEY_COLUMNS = ("text", "lang", "source")


def row_key(docs: DataFrame) -> Column:
    """Build a join key that handles null or duplicate `doc_id`s. Identical rows share a key."""
    key_columns = [F.col(name) for name in _ROW_KEY_COLUMNS if name in docs.columns]
    digest = F.xxhash64(*key_columns, *(column.isNull() for column in key_columns))
    return F.struct("doc_id", digest.alias("digest")).alias("row_key")


def keyed(docs: DataFrame) -> DataFrame:
    """Return each document's `row_key`, nesting its columns in `doc` to avoid name collisions."""
    return docs.select(row_key(docs), F.struct("*").alias("doc"))


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop documents whose verdict has `kept` set to false, preserving all columns.

    Only the rejected keys are joined, so no text is shuffled as long as they can be broadcast.
    """
    rejected_keys = materialize(
        verdicts.filter("NOT kept").select("row_key").distinct()
    )
    accepted_docs = lookup_join(
        keyed(docs), rejected_keys, "row_key", "left_anti", spread_like=verdicts
    )
    return accepted_docs.select("doc.*")
