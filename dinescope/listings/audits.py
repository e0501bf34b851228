"""Data quality audits for cleaning: unparseable values and removed or retained duplicates."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinescope.functions.text import fingerprint
from dinescope.listings.cleaning import (
    PARSERS,
    UNUSED_COLUMNS,
    listing_id,
    parse_listings,
)
from dinescope.listings.profiling import value_counts
from dinescope.operators.joins import split_off_hot_keys
from dinescope.operators.projection import with_columns_no_pushdown

_COUNT_COLUMNS = ("raw_rows", "distinct_rows", "cleaned_rows", "visible_rows")
_FINGERPRINT_BYTES = 32


def unparsed_values(raw: DataFrame) -> DataFrame:
    """Return the raw ratings, costs and flags that parse to null, with their counts."""
    value = F.col("value")
    parse_failed = F.coalesce(
        *(
            F.when(F.col("column_name") == name, parser(value).isNull())
            for name, parser in PARSERS.items()
        )
    )
    counts = value_counts(raw, list(PARSERS)).dropna(subset="value")
    flagged = with_columns_no_pushdown(counts, {"fails": parse_failed})
    return flagged.filter("fails").select(
        "column_name", value.alias("raw_value"), "listings"
    )


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Return a single row of duplicate counts at each level of strictness.

    From strictest to loosest, rows are compared on raw values, parsed values, the columns that
    cleaning retains, and listing id. Duplicates always share an id, so one shuffle of fingerprints
    co-locates them. Hot keys with too many rows for one task use multi-stage aggregation.
    """
    unused_cols = [name for name in raw.columns if name in UNUSED_COLUMNS]
    row_keys = {
        "_unused": _compact_row_key(unused_cols),
        "_spelling": _compact_row_key(list(PARSERS)),
    }
    parsed = parse_listings(raw.withColumns(row_keys).drop(*unused_cols))
    output_hash = fingerprint([name for name in parsed.columns if name not in row_keys])
    keyed = parsed.select(listing_id(raw), output_hash.alias("_visible"), *row_keys)

    non_skewed, skewed = split_off_hot_keys(keyed, "listing_id")
    counts = _count_distinct_by_sorting(non_skewed).unionByName(
        _count_distinct_by_grouping(skewed)
    )
    totals = counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        F.expr("count_if(listing_id IS NOT NULL AND conflicting)").alias(
            "conflicting_listings"
        ),
    )
    return totals.selectExpr(
        "raw_rows",
        "raw_rows - distinct_rows AS raw_duplicates",
        "cleaned_rows",
        "distinct_rows - cleaned_rows AS merged_by_parsing",
        "cleaned_rows - visible_rows AS lookalikes_kept",
        "conflicting_listings",
    )


def _compact_row_key(columns: list[str]) -> Column:
    """Build a row key from the length-prefixed values or their fingerprint, whichever is shorter.

    Unlike fingerprints, plain values compress in a shuffle. They are only used when strictly
    shorter, so they never collide with a fingerprint.
    """
    values = [F.col(name).cast("string") for name in columns]
    lengths = [
        F.coalesce(F.octet_length(value), F.lit(-1)).cast("string") for value in values
    ]
    key = F.concat_ws(":", *chain(*zip(lengths, values, strict=True))).cast("binary")
    return F.when(F.octet_length(key) < _FINGERPRINT_BYTES, key).otherwise(
        fingerprint(columns)
    )


def _count_distinct_by_sorting(df: DataFrame) -> DataFrame:
    """Compute each row's contribution to the counts by comparing it to the previous sorted row."""
    listing_window = Window.partitionBy("listing_id").orderBy(
        "_visible", "_unused", "_spelling"
    )

    def differs_from_previous(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.lag(name).over(listing_window))

    is_new_visible = differs_from_previous("_visible")
    is_new_cleaned = is_new_visible | differs_from_previous("_unused")
    is_new_raw = is_new_cleaned | differs_from_previous("_spelling")
    # Flag a conflict only at the first change in `_visible`, so each listing is counted once.
    previous_equals_first = F.lag("_visible").over(listing_window) == F.first(
        "_visible"
    ).over(listing_window)
    return df.select(
        "listing_id",
        F.lit(1).alias("raw_rows"),
        is_new_raw.cast("int").alias("distinct_rows"),
        is_new_cleaned.cast("int").alias("cleaned_rows"),
        is_new_visible.cast("int").alias("visible_rows"),
        (is_new_visible & previous_equals_first).alias("conflicting"),
    )


def _count_distinct_by_grouping(df: DataFrame) -> DataFrame:
    """Aggregate per-listing counts in stages, so no task needs all the rows of a listing."""
    keys, count_cols = df.columns, []
    for name in _COUNT_COLUMNS:
        prior_sums = (F.sum(count_col).alias(count_col) for count_col in count_cols)
        df = df.groupBy(*keys).agg(F.count("*").alias(name), *prior_sums)
        keys, count_cols = keys[:-1], [*count_cols, name]
    return df.withColumn("conflicting", F.col("visible_rows") > 1)
