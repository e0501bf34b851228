"""Builders for small test corpora. All text is synthetic."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "no", "ki"],
    "bb": ["zor", "ég", "ul", "pé", "dry", "où", "vax", "ch"],
    "cc": ["ба", "ро", "ви", "жу", "лен", "да", "ко", "ты"],
}

# Column names that collide with those the operators use internally.
CLASHING_NAMES = (
    "size",
    "kept",
    "row_key",
    "doc",
    "copies",
    "length",
    "offset",
    "score",
    "role",
    "x",
    "kind",
    "n_tokens",
    "count",
    "group",
    "rank",
    "row",
    "start",
    "_row",
    "_salt",
    "trusted",
    "odd.name",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def generate_text(rng: Random, words: int, lang: str = "aa") -> str:
    """Generate random words with sentence and line breaks."""
    parts, capitalize = [], True
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 2, 3, 4])))
        separator = rng.choices([" ", ". ", ".\n"], [90, 8, 2])[0]
        parts.append((word.capitalize() if capitalize else word) + separator)
        capitalize = separator != " "
    return "".join(parts)


def generate_document_rows(count: int, words: int = 60, seed: int = 0) -> list[tuple]:
    rng = Random(seed)
    lang_source_pairs = [(["aa", "bb"][n % 2], f"s{n % 3}") for n in range(count)]
    return [
        (n, generate_text(rng, rng.randint(words // 2, 2 * words), lang), lang, source)
        for n, (lang, source) in enumerate(lang_source_pairs)
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    rng = Random(1)
    duplicate_row = (9005, generate_text(rng, 40), "aa", "s0")
    return [
        (9000, None, "aa", "s0"),
        (9001, "", None, None),
        (9002, " \t\r\n\x0b\x0c", "aa", None),
        (9003, "ONE", None, "s1"),
        (9004, "É\u00a0é \u2003 語 😀 \x00 12 " + "x" * 70, "bb", ""),
        duplicate_row,
        duplicate_row,
        (9005, generate_text(rng, 30), "aa", "s1"),
        (None, generate_text(rng, 50), "aa", "s0"),
        (-7, generate_text(rng, 30_000), "aa", "s2"),
    ]


def documents(spark: SparkSession, rows: list[tuple], parts: int = 2) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return (
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .select("*", *extra_columns)
        .repartition(parts)
    )
