"""Per-document text statistics, using only built-in Spark functions.

All statistics are computed row by row, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.llm.common.texts import WORD_PATTERN

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace `text` with counts computed over the full text. All counts are 0 for null text.

    - `n_words`, `n_distinct_words`, `word_chars`: words, distinct words and code points in words
    - `n_symbols`, `n_capitals`: characters in `SYMBOLS` and uppercase letters
    - `n_lines`, `n_dup_lines`: lines containing a word, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once
    """
    passthrough_cols = df.drop("text").columns
    text = F.coalesce("text", F.lit(""))
    tokenized = df.select(
        *passthrough_cols,
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_matching_chars(SYMBOLS),
        "n_capitals": _count_matching_chars(r"\p{Lu}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return tokenized.select(
        *passthrough_cols,
        *(expr.cast("bigint").alias(name) for name, expr in counts.items()),
    )


def _count_matching_chars(character_class: str) -> Column:
    return F.length(F.regexp_replace("text", f"[^{character_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, compared by 64-bit hash. Sorts only if there are duplicates."""

    def hash_window(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS)))

    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            _evaluate_once(_repeated_window_starts(hashes), _count_covered_words),
        ).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), hash_window
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _evaluate_once(hashes, count_from_hashes)
    ).otherwise(0)


def _repeated_window_starts(hashes: Column) -> Column:
    """Return the ascending start offsets of duplicate windows, found by comparing adjacent sorted hashes."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                F.get(sorted_entries, index + offset)["key"] for offset in (-1, 1)
            )
            return (entry["key"] == prev_key) | (entry["key"] == next_key)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    entries = F.transform(
        hashes, lambda key, index: F.struct(key.alias("key"), index.alias("start"))
    )
    return _evaluate_once(F.sort_array(entries), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, counting overlaps once."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `expr` to `func` as a bound variable, so that lambdas don't re-evaluate it per element."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
