"""Binary storage for a tokenized corpus, with random access to tokens without block decoding.

A corpus directory contains `.dac` files (see `kernels.addressable`) and a `manifest` table listing
each file and its offset in the corpus. Files are content-addressed and the manifest is written last,
so a failed or duplicated task leaves at worst an orphan file.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.steps import get_shuffle_partitions, store, with_prefix_sum
from dinescope.llm.common.texts import broadcast_encoder
from dinescope.llm.kernels.addressable import TokenFile, encode_file
from dinescope.llm.kernels.runs import (
    SLICE_BYTES,
    split_into_spans,
    text_slices,
    to_binary,
)
from dinescope.sources.files import is_committed, qualify_path
from dinescope.sources.scratch import scratch_space
from dinescope.sources.tables import read_table, table_path, write_table

MANIFEST = "manifest"

_MANIFEST_SCHEMA = "part bigint, file string, documents bigint, tokens bigint, bytes bigint, crc32 bigint"

# Positions are matched to files by an equi-join on buckets of 2 ** _STRETCH_BITS tokens.
_STRETCH_BITS = 20


class _DocumentBatch(NamedTuple):
    """Consecutive documents: their `doc_id` and `row`, flattened token ids and token counts."""

    rows: pa.RecordBatch
    ids: np.ndarray
    lengths: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 4_000_000,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    Documents are never split across files, and a file is closed once it reaches `tokens_per_file`.
    Returns the manifest: `file`, `start` (global token offset), `documents`, `tokens`, `bytes` and
    `crc32`. Raises `SetupError` if `folder` already contains a committed corpus.

    Null or empty text is written as just `end_id`, and a very long text produces a larger file. Rows
    with a null `doc_id` sort last; rows with the same `doc_id` are all written, ordered by text hash.
    Extra columns are ignored, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    if is_committed(spark, table_path(folder, MANIFEST)):
        raise SetupError(f"{folder} already holds token files")
    encoder = broadcast_encoder(spark, tokenizer_path)
    base_uri = qualify_path(spark, folder)

    def tokenize(batch: pa.RecordBatch) -> _DocumentBatch:
        # Copy the rows, because a slice would keep all of the batch's text in memory.
        rows = batch.drop_columns("text").take(np.arange(len(batch)))
        return _DocumentBatch(rows, *encoder().encode(batch["text"], end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_batches in _group_into_files(
            map(tokenize, text_slices(batches)), tokens_per_file
        ):
            yield _write_file(base_uri, doc_batches)

    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    )
    with scratch_space(spark):
        files = store(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA))
        manifest = with_prefix_sum(files, F.col("tokens"), [], ["part"], "start")
        return write_table(manifest.drop("part"), folder, MANIFEST)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents from the token files as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit
    integers. A checksum mismatch in any file fails the job.
    """
    base_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            content = _open(base_uri, entry["file"])
            if zlib.crc32(content) != entry["crc32"]:
                raise ValueError(f"{entry['file']} does not match its checksum")
            file = TokenFile(content)
            doc_ids = file.doc_ids()
            ids = file.all_tokens()
            lengths = np.diff(file.offsets)
            for span in split_into_spans(lengths, SLICE_BYTES // ids.itemsize):
                tokens = ids[file.offsets[span.start] : file.offsets[span.stop]]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[span],
                        "start": entry["start"] + file.offsets[span],
                        "n_tokens": lengths[span],
                        "ids": to_binary(tokens, lengths[span]),
                    }
                )

    manifest = read_table(spark, folder, MANIFEST).repartition(
        get_shuffle_partitions(spark), "start"
    )
    return manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token_id` at each distinct `position`, dropping positions outside the corpus."""
    spark = positions.sparkSession
    base_uri = qualify_path(spark, folder)

    def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = file = None
        for batch in batches:
            batch_positions = batch["position"].to_numpy()
            file_offsets = batch["start"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(file_offsets, prepend=-1)), len(file_offsets)]
            ):
                if file_name != (file_name := batch["file"][start].as_py()):
                    file = TokenFile(_open(base_uri, file_name))
                ids = file.tokens_at(
                    batch_positions[start:end] - file_offsets[start]
                ).astype(np.int64)
                yield pa.record_batch(
                    {"position": batch_positions[start:end], "token_id": ids}
                )

    last_position = F.col("start") + F.col("tokens") - 1
    buckets = F.sequence(
        F.shiftright("start", _STRETCH_BITS), F.shiftright(last_position, _STRETCH_BITS)
    )
    bucketed_files = read_table(spark, folder, MANIFEST).withColumn(
        "stretch", F.explode(buckets)
    )
    distinct_positions = positions.select(F.col("position").cast("bigint")).distinct()
    bucketed_positions = distinct_positions.withColumn(
        "stretch", F.shiftright("position", _STRETCH_BITS)
    )
    return (
        bucketed_positions.join(bucketed_files, "stretch")
        .filter(F.col("position").between(F.col("start"), last_position))
        .select("position", "file", "start")
        .repartition("start")
        .sortWithinPartitions("position")
        .mapInArrow(lookup_tokens, "position bigint, token_id bigint")
    )


def _group_into_files(
    doc_batches: Iterable[_DocumentBatch], tokens_per_file: int
) -> Iterator[list[_DocumentBatch]]:
    """Yield the batches for each file, rolling over after the document that reaches `tokens_per_file`."""
    buffer, n_buffered = [], 0
    for rows, ids, lengths in doc_batches:
        while len(rows):
            end_offsets = np.cumsum(lengths)
            n_docs = min(
                np.searchsorted(end_offsets, tokens_per_file - n_buffered) + 1,
                len(rows),
            )
            n_tokens = end_offsets[n_docs - 1]
            buffer.append(
                _DocumentBatch(rows[:n_docs], ids[:n_tokens], lengths[:n_docs])
            )
            rows = rows[n_docs:]
            ids = ids[n_tokens:]
            lengths = lengths[n_docs:]
            n_buffered = n_buffered + n_tokens
            if n_buffered >= tokens_per_file:
                yield buffer
                buffer, n_buffered = [], 0
    if buffer:
        yield buffer


def _write_file(base_uri: str, doc_batches: list[_DocumentBatch]) -> pa.RecordBatch:
    """Write a token file to a staging path, rename it once complete, and return its manifest entry."""
    row_batches, ids, lengths = zip(*doc_batches, strict=True)
    rows = pa.concat_batches(row_batches)
    ids = np.concatenate(ids)
    content = encode_file(rows["doc_id"], ids, np.concatenate(lengths))
    file_name = f"{xxhash.xxh3_128_hexdigest(content)}.dac"

    file_system, folder = _file_system(base_uri)
    file_system.create_dir(folder)
    staging_path = f"{folder}/_{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(staging_path) as stream:
        stream.write(content)
    file_system.move(staging_path, f"{folder}/{file_name}")
    entry = {"part": rows["row"][0].as_py(), "file": file_name, "documents": len(rows)}
    file_stats = {
        "tokens": len(ids),
        "bytes": len(content),
        "crc32": zlib.crc32(content),
    }
    return pa.RecordBatch.from_pylist([entry | file_stats])


def _open(base_uri: str, file_name: str) -> pa.Buffer:
    """Return a file's content, memory-mapping local files and downloading remote ones."""
    file_system, folder = _file_system(base_uri)
    if isinstance(file_system, fs.LocalFileSystem):
        file_system = fs.LocalFileSystem(use_mmap=True)
    with file_system.open_input_file(f"{folder}/{file_name}") as file:
        return file.read_buffer()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping `s3a` to Arrow's `s3` scheme."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
