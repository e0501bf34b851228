"""Incremental token totals by source, language and tokenizer version.

A change record holds a document's counts and a `sign`: +1 for an insert and -1 for a delete. An
update is a delete plus an insert. Totals are additive, so a commit reads only its own batch and the
latest totals, never the corpus or earlier batches.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.errors import ConstraintError, SetupError
from dinescope.llm.common.texts import Columns, map_texts, broadcast_encoder
from dinescope.llm.kernels.runs import to_list
from dinescope.sources.files import list_names, publish_folder, remove_own_folder
from dinescope.sources.tables import create_local_dataframe, table_path, write_table

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{name} bigint" for name in MEASURES)]
)
_COMMIT_PATTERN = re.compile(r"(\d{10})-([A-Za-z0-9_-]+)")


def tokenizer_version(path: str) -> str:
    """Return the file stem and content hash, so that a modified tokenizer gets separate totals."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(docs: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Return `doc_id`, the `KEYS` columns, `n_tokens` and `n_bytes` per input row and tokenizer.

    No special tokens are added and text is never truncated. Null text is treated as empty, duplicate
    rows are counted separately, extra columns are ignored, and empty input gives an empty result.
    """
    if not tokenizer_paths:
        raise SetupError("name at least one tokenizer")
    encoders = [broadcast_encoder(docs.sparkSession, path) for path in tokenizer_paths]

    def count_batch(texts: pa.Array) -> Columns:
        counts = np.column_stack([encoder().encode(texts)[1] for encoder in encoders])
        return [to_list(counts.ravel(), np.full(len(texts), len(encoders)))]

    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    df = docs.select("doc_id", "source", "lang", n_bytes, "text")
    version = F.lit([tokenizer_version(path) for path in tokenizer_paths])[
        F.col("tokenizer")
    ]
    return (
        map_texts(df, count_batch, "counts array<bigint>")
        .select("*", F.posexplode("counts").alias("tokenizer", "n_tokens"))
        .withColumn("tokenizer_version", version)
        .select("doc_id", *KEYS, "n_tokens", "n_bytes")
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Build insert records from the output of `count_tokens`."""
    return counts.select(*KEYS, "n_tokens", "n_bytes", F.lit(1).alias("sign"))


def deletion_changes(counts: DataFrame) -> DataFrame:
    """Build delete records from the counts the documents were inserted with."""
    return inserted(counts).withColumn("sign", F.lit(-1))


def revision_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build the change records for an update, which may change source, language or version."""
    return deletion_changes(before).unionByName(inserted(after))


@dataclass(frozen=True)
class TokenLedger:
    """A commit log with one directory per batch, holding its net `delta` and the updated `totals`.

    Each commit is written to a staging directory that readers ignore, then published with a single
    rename. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._commits())

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the totals of each non-empty group as of the given batch (default: the latest)."""
        commits = self._commits()
        if as_of is None and not commits:
            return create_local_dataframe(self.spark, [], _TOTALS_SCHEMA)
        return self._read(commits, as_of or next(reversed(commits)), "totals")

    def delta(self, batch: str) -> DataFrame:
        """Return a batch's net change per group."""
        return self._read(self._commits(), batch, "delta")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes idempotently. Return True if this call applied it.

        An already committed batch name is skipped without reading `changes`, so a job can be rerun
        from the start after any failure. A batch that subtracts more than a group's totals is
        rejected entirely. Null is a valid grouping key, a null count or sign is treated as 0, and
        an empty batch leaves the totals unchanged.
        """
        commits = self._commits()
        commit_name = f"{len(commits):010d}-{batch}"
        if not _COMMIT_PATTERN.fullmatch(commit_name):
            raise SetupError(
                f"a batch name may hold letters, digits, '-' and '_', not {batch!r}"
            )
        if batch in commits:
            return False

        staging_dir = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        try:
            delta = write_table(
                _sum_deltas(_to_signed_deltas(changes)), staging_dir, "delta"
            )
            totals = write_table(
                _sum_deltas(self.totals().unionByName(delta)), staging_dir, "totals"
            )
            invalid_row = totals.filter(
                "n_docs <= 0 OR n_tokens < 0 OR n_bytes < 0"
            ).first()
            if invalid_row:
                raise ConstraintError(
                    f"batch {batch} takes back what was not added: {invalid_row}"
                )
            if self._commits() != commits:
                raise SetupError(
                    f"another writer committed to {self.folder}; retry {batch}"
                )
            publish_folder(self.spark, staging_dir, f"{self.folder}/{commit_name}")
        finally:
            remove_own_folder(self.spark, staging_dir)
        return True

    def _commits(self) -> dict[str, str]:
        matches = map(
            _COMMIT_PATTERN.fullmatch, sorted(list_names(self.spark, self.folder))
        )
        return {match[2]: f"{self.folder}/{match[0]}" for match in matches if match}

    def _read(self, commits: dict[str, str], batch: str, table: str) -> DataFrame:
        if batch not in commits:
            raise SetupError(f"{self.folder} has no batch {batch!r}")
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            table_path(commits[batch], table)
        )


def _to_signed_deltas(changes: DataFrame) -> DataFrame:
    sign = F.col("sign").cast("bigint")
    deltas = (sign, sign * F.col("n_tokens"), sign * F.col("n_bytes"))
    return changes.select(
        *(F.col(key).cast("string") for key in KEYS),
        *(
            F.coalesce(delta, F.lit(0)).alias(name)
            for name, delta in zip(MEASURES, deltas)
        ),
    )


def _sum_deltas(df: DataFrame) -> DataFrame:
    """Sum the measures by key with map-side aggregation, dropping groups that net to zero."""
    sums = df.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
