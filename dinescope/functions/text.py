"""String column expressions."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by CSV tools. Matches the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def quoted(name: str) -> str:
    """Quote a column name from input data, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and strip leading and trailing whitespace."""
    return F.lower(strip(text))


def is_missing(text: Column) -> Column:
    """Return true for empty strings and missing-value markers."""
    return text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return F.when(~is_missing(text), text)


def fold_name(name: Column | str) -> Column:
    """Canonicalize a name by normalizing its case, whitespace and Unicode form."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_nfc_lowercase(name), r"\p{IsWhite_Space}+", " "))


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns to a 32-byte digest, to compare rows without shuffling their text.

    Values are length-prefixed, so nulls, empty strings and shifted column boundaries cannot cause
    collisions. The digest is SHA-256 over the full, untruncated values.
    """
    casts = (f"CAST({quoted(name)} AS string)" for name in columns)
    parts = ", ".join(
        f"CAST(coalesce(octet_length({c}), -1) AS string), {c}" for c in casts
    )
    return (
        F.expr(f"unhex(sha2(concat_ws(':', {parts}), 256))") if columns else F.lit(b"")
    )
