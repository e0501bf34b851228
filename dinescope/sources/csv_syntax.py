"""Regular expressions and helpers for parsing and validating CSV text.

A field that starts with a quote may contain commas, line breaks and doubled quotes; a quote
elsewhere is a literal character. Records end in LF or CRLF, and empty lines are not records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.operators.projection import with_columns_no_pushdown

# Status values returned by `file_status`.
READABLE = "ok"
NOT_UTF8 = "not_utf8"
EMPTY = "empty"
OPEN_QUOTE = "open_quote"
MISSING_COLUMN = "missing_column"
LONG_RECORD = "long_record"

_RECORDS_PER_BLOCK = 200

# All repetitions are possessive, so matching runs in linear time and needs no backtracking stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?>"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
# Optional empty lines, then a record; `%s` is the quantifier for fields after the first.
_LINE = rf"(?:\r?\n)*+{_FIELD}(?:,{_FIELD})%s(?:\r?\n|\z)"
_BLOCK = rf"\G(?!\z)(?:{_LINE % '{0,%d}+'}){{1,{_RECORDS_PER_BLOCK}}}+"
_RECORD_OR_EMPTY_LINE = rf"\r?\n|{_RECORD}(?:\r?\n|\z)"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*+)'

COMPLETE_RECORDS = rf"\A(?:{_RECORD_OR_EMPTY_LINE})*+"
ALL_QUOTES_CLOSED = rf"{COMPLETE_RECORDS}\z"
# Matches the rest of the current record in text that starts inside a quoted field.
REST_OF_RECORD = rf'\A{_INSIDE_QUOTES}"{_UNQUOTED_TEXT}(?:,{_FIELD})*+\r?\n'
ONLY_EMPTY_LINES = r"\A(?:\r?\n)*+\z"


def parse_records(text: Column | str) -> Column:
    """Parse each record into an array of still-quoted fields. Assumes no unterminated quotes."""
    return F.transform(F.regexp_extract_all(text, F.lit(_RECORD), 0), _split_fields)


def with_records(blocks: DataFrame) -> DataFrame:
    """Parse `text` into a `records` column, skipping the first record if `begins_with_header`."""
    records = F.filter(
        parse_records("text"),
        lambda _, index: (index > 0) | ~F.col("begins_with_header"),
    )
    return with_columns_no_pushdown(blocks, {"records": records})


def parse_first_record(text: Column | str) -> Column:
    """Return the unquoted field values of the first record."""
    return F.transform(_split_fields(F.regexp_extract(text, _RECORD, 0)), unquote)


def split_valid_blocks(text: Column | str, max_fields: Column) -> Column:
    """Split text into blocks of complete records.

    Stops before the first record with an unterminated quote or more than `max_fields` fields.
    """
    return F.regexp_extract_all(text, F.format_string(_BLOCK, max_fields - 1), 0)


def split_lines(text: Column | str) -> Column:
    """Return the records and empty lines before any unterminated quote, keeping line endings."""
    return F.regexp_extract_all(text, F.lit(rf"\G(?:{_RECORD_OR_EMPTY_LINE})"), 0)


def split_line_blocks(text: Column | str) -> Column:
    """Return the same lines as `split_lines`, grouped into blocks regardless of field count."""
    block_pattern = rf"\G(?:{_RECORD_OR_EMPTY_LINE}){{1,{_RECORDS_PER_BLOCK}}}+"
    return F.regexp_extract_all(text, F.lit(block_pattern), 0)


def field_count(line: Column) -> Column:
    """Count the fields in a line from `split_lines`. An empty line has zero fields."""
    return F.when(line.isin("\n", "\r\n"), 0).otherwise(F.size(_split_fields(line)))


def unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def file_status(
    *,
    not_utf8: Column,
    empty: Column,
    open_quote: Column,
    lacking: Column,
    long_record: Column,
) -> Column:
    """Return a file's first failed check, or `READABLE`. `lacking` lists its missing columns."""
    return (
        F.when(not_utf8, NOT_UTF8)
        .when(empty, EMPTY)
        .when(open_quote, OPEN_QUOTE)
        .when(F.size(lacking) > 0, MISSING_COLUMN)
        .when(long_record, LONG_RECORD)
        .otherwise(READABLE)
    )


def filter_malformed_files(df: DataFrame) -> DataFrame:
    """Return the rows of malformed files, whose `status` is neither `READABLE` nor `EMPTY`."""
    return df.filter(~F.col("status").isin(READABLE, EMPTY))


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
