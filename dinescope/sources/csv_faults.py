"""Locate malformed CSV records by file, record number and line number.

Each block of a malformed file is reduced to per-line field and line break counts. Positions are
running totals at two levels, over a file's blocks and over a block's lines, so no task holds all
the records of a large file, even if every record is malformed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dinescope.errors import SchemaError
from dinescope.operators.projection import with_columns_no_pushdown
from dinescope.sources import csv_syntax
from dinescope.sources.csv_syntax import LONG_RECORD, NOT_UTF8, OPEN_QUOTE
from dinescope.sources.scratch import materialize

_FILE_KEYS = ["file_id", "file_name"]
_BLOCK_KEYS = [*_FILE_KEYS, "place"]


def find_malformed_records(blocks: DataFrame) -> DataFrame:
    """Return one row per record with more fields than its header or an unterminated quote.

    `blocks` contains the complete lines of each malformed file, ordered by `place`, with the file's
    `status` and `header`. Every file has at least one block, possibly without `text`. Record
    numbers start at 0 (the header) and line numbers at 1. Invalid UTF-8 raises `SchemaError` with
    the file name.
    """
    block_stats = materialize(_compute_block_stats(blocks).distinct())
    non_utf8_file = (
        block_stats.filter(F.col("status") == NOT_UTF8)
        .agg(F.min("file_name"))
        .first()[0]
    )
    if non_utf8_file is not None:
        raise SchemaError(f"{non_utf8_file} can't be read: {NOT_UTF8}")
    return _find_long_records(block_stats).unionByName(
        _find_unterminated_records(block_stats), allowMissingColumns=True
    )


def require_well_formed(blocks: DataFrame) -> None:
    """Raise `SchemaError` on malformed records, with the first one's location and a total count."""
    error = F.struct("file_name", "line_number", "fault")
    first_error, count = (
        find_malformed_records(blocks).agg(F.min(error), F.count("*")).first()
    )
    if count:
        location = f"{first_error.file_name}, line {first_error.line_number}"
        raise SchemaError(
            f"{location}: {first_error.fault} (malformed records in all: {count})"
        )


def _compute_block_stats(blocks: DataFrame) -> DataFrame:
    """Count records and line breaks per block, keeping `lines` only if one has too many fields."""

    def compute_line_stats(line: Column) -> Column:
        newline_count = F.octet_length(line) - F.octet_length(
            F.replace(line, F.lit("\n"))
        )
        return F.struct(
            csv_syntax.field_count(line).alias("fields"), newline_count.alias("breaks")
        )

    line_stats = F.transform(
        csv_syntax.split_lines(F.coalesce("text", F.lit(""))), compute_line_stats
    )
    return with_columns_no_pushdown(blocks, {"lines": line_stats}).select(
        *_BLOCK_KEYS,
        "status",
        F.array_size("header").alias("expected_fields"),
        F.size(F.array_remove("lines.fields", 0)).alias("records"),
        F.aggregate("lines.breaks", F.lit(0), lambda acc, x: acc + x).alias("breaks"),
        F.when(
            F.array_max("lines.fields") > F.array_size("header"), F.col("lines")
        ).alias("lines"),
    )


def _find_long_records(block_stats: DataFrame) -> DataFrame:
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("place")
    block_offsets = block_stats.select(
        *_BLOCK_KEYS,
        _exclusive_running_sum(F.col("records"), file_window).alias("first_record"),
        (_exclusive_running_sum(F.col("breaks"), file_window) + 1).alias("first_line"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("index")
    field_count = F.col("line.fields")
    return (
        block_stats.select(
            *_BLOCK_KEYS,
            "expected_fields",
            F.posexplode("lines").alias("index", "line"),
        )
        .withColumn(
            "records",
            _exclusive_running_sum((field_count > 0).cast("int"), block_window),
        )
        .withColumn(
            "breaks", _exclusive_running_sum(F.col("line.breaks"), block_window)
        )
        .filter(field_count > F.col("expected_fields"))
        .join(block_offsets, _BLOCK_KEYS)
        .select(
            *_FILE_KEYS,
            F.expr("first_record + records").alias("record_number"),
            F.expr("first_line + breaks").alias("line_number"),
            F.lit(LONG_RECORD).alias("fault"),
            "expected_fields",
            field_count.alias("found_fields"),
        )
    )


def _find_unterminated_records(block_stats: DataFrame) -> DataFrame:
    """Locate unterminated records, which start right after their file's last complete line."""
    return (
        block_stats.filter(F.col("status") == OPEN_QUOTE)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.sum("records").alias("record_number"),
            (F.sum("breaks") + 1).alias("line_number"),
        )
        .withColumn("fault", F.lit(OPEN_QUOTE))
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value
