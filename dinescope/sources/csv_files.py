"""Read and write listings as CSV with a header, multiline fields and quotes escaped by doubling."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dinescope.errors import SchemaError
from dinescope.functions.parsing import parse_integer, parse_number
from dinescope.functions.text import null_if_missing, quoted
from dinescope.schema import (
    BOOLEAN,
    CLEANED_LISTINGS,
    CSV_HEADERS,
    DOUBLE,
    RAW_LISTINGS,
    TEXT,
    Table,
)
from dinescope.sources import csv_chunks, csv_faults, csv_syntax
from dinescope.sources.files import require_input

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a scrape from a CSV file of any size, or from a directory of files with the same header.

    Invalid UTF-8 raises `SchemaError` with the file name. For an unterminated quote or a record
    with more fields than its header, the error also includes the line number. To skip such files,
    or to read files with different headers, see `dinescope.sources.deliveries`.
    """
    require_input(spark, path, "raw listings")
    files, blocks = csv_chunks.read_blocks(spark, path)
    if not csv_syntax.filter_malformed_files(files).isEmpty():
        csv_faults.require_well_formed(csv_syntax.filter_malformed_files(blocks))
    headers = [row.header for row in files.select("header").dropna().distinct().take(2)]
    if len(headers) != 1 or len(set(headers[0])) < len(headers[0]):
        raise SchemaError(
            f"{path} needs one header, the same in all files, with no name twice"
        )

    records = csv_syntax.with_records(blocks).select(
        F.explode("records").alias("fields")
    )
    values = records.select(F.transform("fields", csv_syntax.unquote).alias("values"))
    columns = (
        F.get("values", i).alias(name or f"_c{i}") for i, name in enumerate(headers[0])
    )
    return _cast_to_schema(rename_csv_columns(values.select(*columns)), RAW_LISTINGS)


def rename_csv_columns(raw_df: DataFrame) -> DataFrame:
    """Rename CSV headers to the raw schema's column names."""
    return raw_df.withColumnsRenamed(
        {header: name for name, header in CSV_HEADERS.items()}
    )


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite the CSV table `<folder>/<name>.csv`, preserving whitespace and line breaks."""
    df.write.csv(
        csv_path(folder, name),
        mode="overwrite",
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def publish_cleaned_csv(cleaned: DataFrame, folder: str) -> None:
    """Write cleaned listings as CSV into a folder, which may be on an object store."""
    write_csv(cleaned, folder, CLEANED_LISTINGS.name)


def read_cleaned_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read published listings as typed columns. Empty strings and null markers become null."""
    path = csv_path(folder, CLEANED_LISTINGS.name)
    require_input(spark, path, "cleaned listings")
    return _cast_to_schema(_read_text_columns(spark, path), CLEANED_LISTINGS)


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise `SchemaError` listing any required columns missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{description} lack the columns {', '.join(missing)}")


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(
        path,
        multiLine=True,
        mode="FAILFAST",
        # Fail on a header mismatch instead of misaligning the file's columns.
        enforceSchema=False,
        # The default is NUL, which would strip NUL characters from the data.
        charToEscapeQuoteEscaping='"',
        **_CSV_OPTIONS,
    )


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to the table's types. Columns not in its schema remain strings."""
    types = {field.name: field.type for field in table.fields}
    return df.select(
        [
            _cast_string(
                null_if_missing(F.col(quoted(name))), types.get(name, TEXT)
            ).alias(name)
            for name in df.columns
        ]
    )


def _cast_string(text: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return text
    if data_type == BOOLEAN:
        return text.try_cast(BOOLEAN)
    if data_type == DOUBLE:
        return parse_number(text)
    # Tools without a nullable integer type write 7 as 7.0.
    return parse_integer(F.regexp_replace(text, r"\.0*\z", ""), data_type)
