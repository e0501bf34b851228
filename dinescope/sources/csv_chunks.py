"""Parallel reader for CSV files of any size, with support for multiline quoted fields.

Spark's text source splits a file into lines, which are materialized in chunks of about 1 MB. Each
chunk's ending quote state is computed for both possible starting states: outside and inside quotes.
A window over those two flags resolves each chunk's actual starting state. Only records that span
chunk boundaries are then shuffled and reassembled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinescope.operators.joins import lookup_join
from dinescope.operators.projection import with_columns_no_pushdown
from dinescope.sources import csv_syntax
from dinescope.sources.files import input_files, relative_path
from dinescope.sources.scratch import materialize

CHUNK_BYTES = 1 << 20


def read_blocks(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read a file, or a folder recursively, into record blocks, decompressing files as needed.

    Returns two DataFrames. The first has each file's `file_id`, `file_name`, `header` and `status`.
    The second has the blocks of all files, valid or not, with the same columns plus `place` (the
    position in the file), `text` (complete records) and `begins_with_header`. As usual in Spark,
    files whose names start with `_` or `.` are ignored.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    chunks = materialize(
        _build_chunks(lines, relative_path(spark, path, F.col("_metadata.file_path")))
    )
    quote_states = materialize(_resolve_quote_states(chunks))
    blocks = _align_to_records(
        chunks.drop("utf8").join(quote_states, ["file_name", "place"])
    )

    names = input_files(lines).select(
        relative_path(spark, path, F.col("value")).alias("file_name")
    )
    files = materialize(_validate_files(names, quote_states, blocks, required))
    file_columns = [
        F.xxhash64("file_name").alias("file_id"),
        "file_name",
        "header",
        "status",
    ]
    begins_with_header = (F.col("place") == F.col("header_place")).alias(
        "begins_with_header"
    )
    blocks_with_status = lookup_join(
        blocks, files, "file_name", spread_like=quote_states
    )
    return files.select(*file_columns), blocks_with_status.select(
        *file_columns, "place", "text", begins_with_header
    )


def _build_chunks(lines: DataFrame, file_name: Column) -> DataFrame:
    """Group lines into chunks, each with its position (`place`) and quote state transitions."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"]
            file_indices = batch["file_name"].dictionary_encode().indices
            chunk_keys = [
                file_indices,
                batch["split"],
                np.cumsum(pc.binary_length(text)) // CHUNK_BYTES,
            ]
            chunk_starts = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0))
            chunk_lines = pa.ListArray.from_arrays(
                np.append(chunk_starts, len(text)), text
            )
            chunk_text = pc.binary_join(chunk_lines, pa.scalar(b"", text.type))
            yield batch.drop_columns("text").take(chunk_starts).append_column(
                "text", chunk_text
            )

    indexed_lines = lines.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.concat("value", F.lit("\n")).cast("binary").alias("text"),
    )
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return indexed_lines.mapInArrow(concat_lines, indexed_lines.schema).select(
        "file_name",
        F.array("split", "line").alias("place"),
        text.alias("text"),
        F.is_valid_utf8(F.col("text").cast("string")).alias("utf8"),
        (~text.rlike(csv_syntax.ALL_QUOTES_CLOSED)).alias("opens"),
        (~F.concat(F.lit('"'), text).rlike(csv_syntax.ALL_QUOTES_CLOSED)).alias(
            "stays_open"
        ),
        text.rlike(csv_syntax.REST_OF_RECORD).alias("ends_record"),
    )


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Compute whether each chunk starts and ends inside quotes (`starts_open`, `ends_open`).

    A chunk either overwrites, preserves or toggles the quote state. `seam` is a running count of
    chunks not fully `enclosed` in a record, so it identifies a chunk's trailing partial record.
    A record with `seam` above `closed_seams` is unterminated and is not reassembled. The window
    holds one row per megabyte of input.
    """
    running_window = Window.partitionBy("file_name").orderBy("place")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flipped = F.col("flipped")
    base_state = F.last(F.when(opens == stays_open, opens != flipped), ignorenulls=True)
    last_complete_id = F.max("seam").over(Window.partitionBy("file_name")) - 1
    return (
        chunks.withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(running_window) % 2 == 1
        )
        .withColumn(
            "ends_open",
            F.coalesce(base_state.over(running_window), F.lit(False)) != flipped,
        )
        .withColumn(
            "starts_open", F.lag("ends_open", default=False).over(running_window)
        )
        .withColumn("enclosed", F.expr("starts_open AND NOT ends_record"))
        .withColumn("seam", F.count_if(~F.col("enclosed")).over(running_window))
        .withColumn("closed_seams", last_complete_id)
        .drop("text", "opens", "stays_open", "ends_record", "flipped")
    )


def _align_to_records(chunks: DataFrame) -> DataFrame:
    """Realign chunks into blocks of complete records, with `place` as the per-file sort key."""
    head = (
        F.when(F.col("enclosed"), F.col("text"))
        .when(
            F.col("starts_open"), F.regexp_extract("text", csv_syntax.REST_OF_RECORD, 0)
        )
        .otherwise("")
    )
    remainder = F.expr("substr(text, length(head) + 1)")
    body = F.when(
        F.col("ends_open"), F.regexp_extract(remainder, csv_syntax.COMPLETE_RECORDS, 0)
    )
    chunks_with_head = with_columns_no_pushdown(chunks, {"head": head})
    split_chunks = with_columns_no_pushdown(
        chunks_with_head, {"body": body.otherwise(remainder)}
    )

    # Extend the `place` sort key with 0 for a chunk's head, 1 for its body and 2 for its tail.
    fragments_expr = """stack(2,
        seam - int(NOT enclosed), array_append(place, 0L), head,
        seam, array_append(place, 2L), substr(text, length(head) + length(body) + 1)
    ) AS (seam, place, text)"""
    boundary_records = (
        split_chunks.filter("starts_open OR ends_open")
        .selectExpr("file_name", "closed_seams", fragments_expr)
        .filter("text != '' AND seam <= closed_seams")
        .groupBy("file_name", "seam")
        .agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("parts"))
        .selectExpr(
            "file_name", "parts[0].place AS place", "array_join(parts.text, '') AS text"
        )
    )
    bodies = split_chunks.selectExpr(
        "file_name", "array_append(place, 1L) AS place", "body AS text"
    )
    return bodies.unionByName(materialize(boundary_records))


def _validate_files(
    names: DataFrame,
    quote_states: DataFrame,
    blocks: DataFrame,
    required: Sequence[str],
) -> DataFrame:
    file_states = quote_states.groupBy("file_name").agg(
        F.bool_and("utf8").alias("utf8"),
        F.max_by("ends_open", "place").alias("ends_open"),
    )
    max_field_count = F.array_max(F.transform(csv_syntax.parse_records("text"), F.size))
    file_stats = (
        with_columns_no_pushdown(blocks, {"widest": max_field_count})
        .filter("widest IS NOT NULL")
        .select(
            "file_name",
            "place",
            "widest",
            csv_syntax.parse_first_record("text").alias("header"),
        )
        .groupBy("file_name")
        .agg(
            F.min_by("header", "place").alias("header"),
            F.min("place").alias("header_place"),
            F.max("widest").alias("widest"),
        )
    )
    status = csv_syntax.file_status(
        not_utf8=~F.col("utf8"),
        empty=F.expr("header IS NULL AND ends_open IS NOT TRUE"),
        open_quote=F.col("ends_open"),
        lacking=F.array_except(F.lit(list(required)).cast("array<string>"), "header"),
        long_record=F.col("widest") > F.size("header"),
    )
    files = names.join(file_states, "file_name", "left").join(
        file_stats, "file_name", "left"
    )
    return files.select("file_name", "header", "header_place", status.alias("status"))
