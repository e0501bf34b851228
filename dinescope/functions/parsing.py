"""Lenient parsers for scraped values. Malformed values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dinescope.functions.text import is_missing, strip

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_NUMBER_PATTERN = (
    rf"\A\p{{IsWhite_Space}}*+({_DECIMAL_PATTERN})\p{{IsWhite_Space}}*+\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

MAX_RATING = 5


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept `nan`, `inf` and `3.1d`."""
    number = F.nullif(
        F.regexp_extract(text, _PADDED_NUMBER_PATTERN, 1), F.lit("")
    ).cast("double")
    finite = F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))
    # Adding zero normalizes -0.0 to 0.0, so equal numbers have the same string representation.
    return finite + 0.0


def parse_integer(text: Column, integer_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as `integer_type`, returning null on overflow."""
    return F.regexp_substr(text, F.lit(_INTEGER_PATTERN)).try_cast(integer_type)


def parse_rating(text: Column | str) -> Column:
    """Parse `4.1/5`, `4.1 /5` or `4.1`. Range validation is left to the load jobs and reports."""
    return parse_number(F.replace(text, F.lit("/5")))


def parse_cost(text: Column | str) -> Column:
    """Parse a cost such as `800` or `1,200`."""
    return parse_number(F.replace(text, F.lit(",")))


def parse_yes_no(text: Column) -> Column:
    """Parse exactly `Yes` or `No` as a boolean."""
    return F.when(text == "Yes", True).when(text == "No", False)


def is_valid_rating(rating: Column) -> Column:
    """Check that a rating is within the site's scale, which rules out misparsed values."""
    return rating.between(0, MAX_RATING)


def primary_cuisine(cuisines: Column | str) -> Column:
    """Return the first entry of a comma-separated list of cuisines."""
    return strip(F.substring_index(cuisines, ",", 1))


def cuisine_set(cuisines: Column | str) -> Column:
    """Split on commas into sorted, distinct cuisines, dropping blanks and missing-value markers."""
    entries = F.transform(F.split(cuisines, ","), strip)
    return F.sort_array(
        F.array_distinct(F.filter(entries, lambda entry: ~is_missing(entry)))
    )
