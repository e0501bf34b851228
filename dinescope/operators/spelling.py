"""Fuzzy join on edit distance, using blocking keys to avoid a cross join.

Each string is split into segments. Two edits affect at most two segments, so a string within that
distance contains all the others at nearly the same offsets (Arasu, Ganti and Kaushik, VLDB 2006).
Strings are therefore joined on what remains after dropping each combination of segments. Each key
covers most of the string, so a common suffix such as "Road" doesn't create a hot key, and the
number of keys is independent of string length.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.operators.joins import lookup_join
from dinescope.sources.scratch import materialize

_BLOCKING_KEY_SEGMENTS = 4


def fuzzy_join(
    df: DataFrame,
    text_col: str,
    lookup_df: DataFrame,
    lookup_text_col: str,
    max_edits: int,
) -> DataFrame:
    """Join to lookup rows within Levenshtein distance `max_edits`, adding a `distance` column.

    A pair appears once per shared blocking key, so aggregate or deduplicate the result.
    """
    # Materialize the index, or Spark's broadcast size estimate assumes one row per lookup row.
    index_df = materialize(
        _with_blocking_keys(lookup_df, lookup_text_col, max_edits, growths=(0,))
    )
    probe_df = _with_blocking_keys(df, text_col, max_edits, growths=(-1, 0, 1))
    candidates_df = lookup_join(probe_df, index_df, "_remainder")
    distance = F.levenshtein(text_col, lookup_text_col, max_edits)
    return (
        candidates_df.drop("_remainder")
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def _with_blocking_keys(
    df: DataFrame, text_col: str, max_edits: int, growths: Sequence[int]
) -> DataFrame:
    """Explode to one blocking key per combination of dropped segments and their length deltas."""
    num_segments = max_edits + _BLOCKING_KEY_SEGMENTS
    combinations_sql = ", ".join(
        f"array({', '.join(map(str, (*dropped_segments, num_segments, *length_deltas, 0)))})"
        for dropped_segments in combinations(range(num_segments), max_edits)
        for length_deltas in product(growths, repeat=max_edits)
    )
    # The last entry in each half of `_choice` is a sentinel for the end of the string.
    dropped_segments = [F.col("_choice")[n] for n in range(max_edits + 1)]
    length_deltas = [F.col("_choice")[max_edits + 1 + n] for n in range(max_edits + 1)]
    original_length = F.length(text_col) - sum(length_deltas)

    def get_segment_offset(segment: Column) -> Column:
        return F.floor(segment * F.col("_length") / num_segments).cast("int")

    key_parts, start, shift = [], F.lit(0), F.lit(0)
    for segment, delta in zip(dropped_segments, length_deltas, strict=True):
        key_parts.append(
            F.substr(
                F.col(text_col), start + shift + 1, get_segment_offset(segment) - start
            )
        )
        start = get_segment_offset(segment + 1)
        shift = shift + delta
    return (
        df.withColumn("_choice", F.expr(f"explode(array({combinations_sql}))"))
        .withColumn("_length", original_length)
        .select(
            *df.columns,
            F.xxhash64("_length", *dropped_segments, *key_parts).alias("_remainder"),
        )
    )
