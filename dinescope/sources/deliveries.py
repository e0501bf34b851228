"""Read and validate delivered CSV files, which may be malformed or have different headers.

Spark's CSV source applies one header to all files, silently repairs broken quoting and can't split
a file with quoted line breaks. This module validates each file as a whole and splits it into blocks
of complete records, so expensive field parsing is distributed across the cluster even if one file
holds most of the records. Deliveries are the rows of a log table, or else the files under a folder.

Each block is a row of `file_id`, `file_name`, `status`, `header`, `begins_with_header` and `text`.
A rejected file has a single block with null `text`.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dinescope.errors import MissingInputError
from dinescope.functions.parsing import parse_integer
from dinescope.functions.text import null_if_missing
from dinescope.operators.joins import lookup_join
from dinescope.operators.projection import with_columns_no_pushdown
from dinescope.schema import (
    CSV_HEADERS,
    DELIVERIES,
    RAW_LISTINGS,
    REQUIRED_RAW_COLUMNS,
    TEXT,
    Field,
)
from dinescope.sources import csv_chunks, csv_syntax
from dinescope.sources.csv_syntax import READABLE
from dinescope.sources.files import exists, is_file, relative_path, require_input
from dinescope.sources.scratch import materialize
from dinescope.sources.tables import read_table, table_path

_REQUIRED_HEADERS = [CSV_HEADERS.get(name, name) for name in REQUIRED_RAW_COLUMNS]
_FILE_COLUMNS = ["file_id", "file_name", "status"]
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def has_delivery_log(spark: SparkSession, folder: str) -> bool:
    return not is_file(spark, folder) and exists(
        spark, table_path(folder, DELIVERIES.name)
    )


def read_latest(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the latest version of each file and return the accepted records and rejected files."""
    if has_delivery_log(spark, folder):
        latest = _get_latest_deliveries(read_table(spark, folder, DELIVERIES))
        return get_accepted_records(parse_deliveries(latest)), rejected_files(
            _with_file_status(latest)
        )
    files, blocks = _read_files(spark, folder)
    return get_accepted_records(_parse_blocks(blocks)), rejected_files(files)


def audit_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the `audit_deliveries` report for a folder's log, or its files if there is no log."""
    if has_delivery_log(spark, folder):
        return audit_deliveries(read_table(spark, folder, DELIVERIES))
    files, blocks = _read_files(spark, folder)
    return _build_audit_report(blocks, files)


def read_malformed_file_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read malformed deliveries, superseded or not, as blocks of complete lines for `csv_faults`.

    `path` is a folder with a delivery log, a folder of files or a single file.
    """
    if not has_delivery_log(spark, path):
        return csv_syntax.filter_malformed_files(_scan_files(spark, path)[1])
    malformed_files = csv_syntax.filter_malformed_files(
        _with_file_status(read_table(spark, path, DELIVERIES))
    )
    indexed_blocks = F.posexplode_outer(csv_syntax.split_line_blocks("content")).alias(
        "place", "text"
    )
    return malformed_files.select(*_FILE_COLUMNS, "header", indexed_blocks).hint(
        "rebalance"
    )


def stream_files(
    spark: SparkSession, reader: DataStreamReader, folder: str
) -> DataFrame:
    """Stream files arriving under a folder as delivery log rows. Files over 2 GB raise an error."""
    require_input(spark, folder, "delivered files")
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    file_name = relative_path(spark, folder, F.col("_metadata.file_path"))
    return files.select(
        F.xxhash64(file_name).alias("file_id"),
        file_name.alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        F.col("content").cast("string"),
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse logged files into one typed row per accepted record and one row per rejected file.

    All rows include `file_id`, `file_name` and `status`; rejected rows are otherwise null. Use
    `get_accepted_records` and `rejected_files` to separate them.
    """
    num_partitions = int(
        deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks = _explode_blocks(deliveries)
    return _parse_blocks(
        blocks.repartition(num_partitions)
        if blocks.isStreaming
        else blocks.hint("rebalance")
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw listings from readable deliveries, each with its `file_name`."""
    return parsed_df.filter(F.col("status") == READABLE).drop("file_id", "status")


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, each with its rejection `reason`."""
    rejected_df = parsed_df.filter(F.col("status") != READABLE)
    return rejected_df.select("file_id", "file_name", F.col("status").alias("reason"))


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each delivery's validation status, record counts and whether it was superseded.

    Records are counted in the task that reads their file, so file contents are not shuffled.
    """
    return _build_audit_report(_explode_blocks(deliveries), deliveries)


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate the log, keeping the latest delivery for each file name.

    Superseded rows are identified by file ID and row position, without reading `content`.
    """
    position = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    entries = deliveries.withColumn("entry", F.struct("file_id", *position))
    latest = entries.groupBy("file_name").agg(F.max("entry").alias("entry"))
    superseded = materialize(entries.select("entry").join(latest, "entry", "left_anti"))
    return lookup_join(entries, superseded, "entry", "left_anti").drop("entry")


def _scan_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the statuses and blocks of all files at or under `path`, valid or not."""
    require_input(spark, path, "delivered files")
    files, blocks = csv_chunks.read_blocks(spark, path, _REQUIRED_HEADERS)
    if files.isEmpty():
        raise MissingInputError(
            f"{path} holds neither table {DELIVERIES.name} nor CSV files"
        )
    return files, blocks


def _read_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Scan files, replacing each rejected file's blocks with a single block with null `text`."""
    files, blocks = _scan_files(spark, folder)
    is_readable = F.col("status") == READABLE
    return files, blocks.filter(is_readable).unionByName(
        files.filter(~is_readable), True
    )


def _with_file_status(deliveries: DataFrame) -> DataFrame:
    """Add each file's `header`, `status` and `pieces` (blocks up to the first malformed record)."""
    content = F.coalesce("content", F.lit(""))
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    text = F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)

    valid_bytes = F.aggregate(
        "pieces", F.lit(0), lambda acc, block: acc + F.octet_length(block)
    )
    is_malformed = valid_bytes < F.octet_length("content")
    status = csv_syntax.file_status(
        not_utf8=~F.is_valid_utf8("content"),
        empty=F.col("content").rlike(csv_syntax.ONLY_EMPTY_LINES),
        open_quote=is_malformed & ~F.col("content").rlike(csv_syntax.ALL_QUOTES_CLOSED),
        lacking=F.array_except(F.lit(_REQUIRED_HEADERS), "header"),
        long_record=is_malformed,
    )
    files_with_blocks = (
        deliveries.withColumn("content", text)
        .withColumn("header", csv_syntax.parse_first_record("content"))
        .withColumn(
            "pieces", csv_syntax.split_valid_blocks("content", F.size("header"))
        )
    )
    return with_columns_no_pushdown(files_with_blocks, {"status": status})


def _explode_blocks(deliveries: DataFrame) -> DataFrame:
    """Explode logged files into blocks, each with its position in the file (`place`)."""
    readable_blocks = F.when(F.col("status") == READABLE, F.col("pieces"))
    indexed_blocks = F.posexplode_outer(readable_blocks).alias("place", "text")
    blocks = _with_file_status(deliveries).select(
        *_FILE_COLUMNS, "header", indexed_blocks
    )
    return blocks.withColumn("begins_with_header", F.col("place") == 0)


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    headers = [CSV_HEADERS.get(name, name) for name in RAW_LISTINGS.columns]
    column_indices = F.transform(
        F.lit(headers), lambda name: F.array_position("header", name) - 1
    )
    values = F.transform("fields", csv_syntax.unquote)
    records = (
        csv_syntax.with_records(blocks)
        .withColumn("places", column_indices.cast("array<int>"))
        .withColumn("fields", F.explode_outer("records"))
        .filter((F.col("status") != READABLE) | F.col("fields").isNotNull())
        .select(
            *_FILE_COLUMNS,
            "places",
            F.transform(values, null_if_missing).alias("texts"),
        )
    )

    def parse_field(index: int, field: Field) -> Column:
        text = F.expr(f"get(texts, places[{index}])")
        return (text if field.type == TEXT else parse_integer(text, field.type)).alias(
            field.name
        )

    return records.select(
        *_FILE_COLUMNS, *starmap(parse_field, enumerate(RAW_LISTINGS.fields))
    )


def _build_audit_report(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Build the per-delivery report. `distinct` avoids double-counting duplicate log entries."""
    short_records = F.filter(
        "records", lambda record: F.size(record) < F.size("header")
    )
    counts = {
        "records": F.array_size("records"),
        "short_records": F.array_size(short_records),
    }
    file_stats = (
        csv_syntax.with_records(blocks)
        .select(
            *_FILE_COLUMNS,
            "place",
            *(count.alias(name) for name, count in counts.items()),
        )
        .distinct()
        .groupBy(*_FILE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    latest_ids = files.groupBy("file_name").agg(F.max("file_id").alias("newest"))
    return lookup_join(file_stats, latest_ids, "file_name", spread_like=files).select(
        "file_id",
        "file_name",
        F.expr("file_id < newest").alias("superseded"),
        "status",
        *counts,
    )
