"""Data profiling for raw listings: shape, null counts, frequent values and duplicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.functions.numbers import rounded_ratio_half_even
from dinescope.functions.parsing import primary_cuisine
from dinescope.functions.sketches import (
    distinct_sketch,
    estimated_most_frequent,
    coalesce_for_sketches,
)
from dinescope.functions.text import fingerprint, quoted
from dinescope.operators.ordering import top_n_per_group
from dinescope.sources.scratch import checkpoint

_FREQUENCY_COLUMNS = ["rate", "approx_cost", "rest_type", "location", "primary_cuisine"]
_SECTIONS = ["shape", "types", "nulls", *_FREQUENCY_COLUMNS, "duplicates"]

# Number of most frequent values to report per section. Other sections report all values.
TOP_VALUE_LIMITS = {"rate": 20, "approx_cost": 15, "primary_cuisine": 20}

DESCRIPTIVE_COLUMNS = ("name", "location", "rest_type", "cuisines")


def build_profile(raw: DataFrame) -> DataFrame:
    """Build the full profile as one table of `section`, `item`, `n`, `pct` and `column_type`."""
    profile = _profile_structure(raw).unionByName(
        _profile_frequencies(raw), allowMissingColumns=True
    )
    section_order = F.array_position(F.lit(_SECTIONS), profile.section)
    # Sort locations alphabetically so that misspellings appear next to each other.
    frequency = F.when(profile.section != "location", profile.n)
    return profile.orderBy(section_order, frequency.desc(), F.asc_nulls_last("item"))


def _profile_structure(raw: DataFrame) -> DataFrame:
    """Profile shape, types, nulls and duplicates in a single pass over all columns."""
    counts = raw.agg(
        F.count("*").alias("rows"),
        F.count_distinct(fingerprint(raw.columns)).alias("distinct_rows"),
        _null_counts(raw).alias("nulls"),
    )

    def build_row(
        section: str, item: Column | str, n: Column | int | None, column_type=None
    ) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            F.lit(item).alias("item"),
            F.lit(n).cast("bigint").alias("n"),
            F.lit(column_type).cast("string").alias("column_type"),
        )

    types = F.map_entries(
        _to_map_column({name: F.lit(data_type) for name, data_type in raw.dtypes})
    )
    profile_rows = F.concat(
        F.array(
            build_row("shape", "rows", F.col("rows")),
            build_row("shape", "columns", len(raw.columns)),
        ),
        F.transform(
            types, lambda entry: build_row("types", entry.key, None, entry.value)
        ),
        F.transform(
            F.map_entries("nulls"),
            lambda entry: build_row("nulls", entry.key, entry.value),
        ),
        F.array(
            build_row("duplicates", "rows", F.col("rows") - F.col("distinct_rows"))
        ),
    )
    pct = F.when(
        F.col("section") == "nulls",
        rounded_ratio_half_even(F.col("n") * 100, "rows", 1),
    )
    return counts.select("rows", F.inline(profile_rows)).select(
        "section", "item", "n", pct.alias("pct"), "column_type"
    )


def _profile_frequencies(raw: DataFrame) -> DataFrame:
    """Count values in the five columns that inform the cleaning rules, using one shuffle."""
    counts = checkpoint(
        value_counts(
            raw.withColumn("primary_cuisine", primary_cuisine("cuisines")),
            _FREQUENCY_COLUMNS,
        )
        .toDF("section", "item", "n")
        .filter("item IS NOT NULL OR section NOT IN ('location', 'primary_cuisine')")
    )
    limit = _to_map_column(
        {name: F.lit(top_n) for name, top_n in TOP_VALUE_LIMITS.items()}
    )[F.col("section")]
    ranked = top_n_per_group(
        counts.filter(limit.isNotNull()),
        ["section"],
        [F.desc("n"), F.asc_nulls_last("item")],
        max(TOP_VALUE_LIMITS.values()),
    )
    top_values = ranked.filter(F.col("position") <= limit).drop("position")
    return top_values.unionByName(counts.filter(limit.isNull()))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count string column values, including nulls, as `column_name`, `value` and `listings`."""
    unpivoted = df.unpivot([], columns, "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("listings"))


def null_report(df: DataFrame) -> DataFrame:
    """Report columns with nulls by descending null count, with total row and column counts."""
    return (
        df.agg(F.count("*").alias("total_rows"), _null_counts(df).alias("nulls"))
        .select(
            F.explode("nulls").alias("column_name", "null_count"),
            "total_rows",
            F.lit(len(df.columns)).alias("total_columns"),
        )
        .orderBy(F.desc("null_count"), "column_name")
    )


def estimate_cardinality(raw: DataFrame) -> DataFrame:
    """Return exact non-null and approximate distinct counts per column and for full rows (`*`)."""
    # xxhash64 skips nulls, so hash each column first to preserve null positions in the row hash.
    hashes = [F.xxhash64(quoted(name)) for name in raw.columns]
    not_null = [F.col(quoted(name)).isNotNull() for name in raw.columns]
    hashed = coalesce_for_sketches(raw).select(
        *map(F.when, not_null, hashes), F.xxhash64(*hashes)
    )
    names = [*raw.columns, "*"]
    aliases = [f"_{index}" for index in range(len(names))]
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(alias).alias("non_null"),
            F.hll_sketch_estimate(distinct_sketch(F.col(alias))).alias(
                "approx_distinct"
            ),
        )
        for name, alias in zip(names, aliases, strict=True)
    ]
    return (
        hashed.toDF(*aliases)
        .agg(F.array(*stats).alias("figures"))
        .select(F.inline("figures"))
    )


def estimate_frequent_values(raw: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Estimate counts of descriptive column values with relative frequency at least `min_support`.

    To avoid false negatives, values estimated at up to 10% below that threshold are also reported.
    """
    relaxed_support = min_support * 0.9
    candidates = estimated_most_frequent("value", limit=2 * round(1 / relaxed_support))
    return (
        coalesce_for_sketches(raw)
        .unpivot([], list(DESCRIPTIVE_COLUMNS), "column_name", "value")
        .dropna()
        .groupBy("column_name")
        .agg(F.count("*").alias("non_null"), candidates.alias("candidates"))
        .select(
            "column_name",
            "non_null",
            F.inline("candidates").alias("value", "approx_count"),
        )
        .filter(F.col("approx_count") >= F.col("non_null") * relaxed_support)
        .select("column_name", "value", "non_null", "approx_count")
    )


def _null_counts(df: DataFrame) -> Column:
    """Build an aggregate that maps column names to null counts, omitting columns without nulls."""
    counts = {name: F.expr(f"count_if({quoted(name)} IS NULL)") for name in df.columns}
    return F.map_filter(_to_map_column(counts), lambda _, count: count > 0)


def _to_map_column(values: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))
