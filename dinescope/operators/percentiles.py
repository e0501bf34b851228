"""Exact percentiles of integer columns, computed from a histogram without sorting the rows.

A histogram has one row per group and non-null value, with its frequency in column `listings`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinescope.functions.numbers import integer_divide

_BUCKET_BITS = 16


def build_histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group and non-null value."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("listings")
    )


def with_cumulative_counts(
    histogram_df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `below` (rows with a smaller value) and `population` (group total) to a histogram.

    Values are bucketed by their high bits. For 32-bit values, neither the window within a bucket
    nor the window across buckets can exceed 65,536 rows.
    """
    high_bits = F.shiftright(F.col(value_col).cast("bigint"), _BUCKET_BITS).alias(
        "upper_half"
    )
    bucketed_df = histogram_df.withColumn("_bucket", F.struct(*group_cols, high_bits))

    group_window = Window.partitionBy(*(f"_bucket.{name}" for name in group_cols))
    offsets_df = (
        bucketed_df.groupBy("_bucket")
        .agg(F.sum("listings").alias("size"))
        .select(
            "_bucket",
            (F.sum("size").over(group_window.orderBy("_bucket")) - F.col("size")).alias(
                "_offset"
            ),
            F.sum("size").over(group_window).alias("population"),
        )
    )
    running_total = F.sum("listings").over(
        Window.partitionBy("_bucket").orderBy(value_col)
    )
    return (
        bucketed_df.withColumn("_within", running_total - F.col("listings"))
        .join(offsets_df, "_bucket")
        .select(
            *histogram_df.columns,
            F.expr("_offset + _within").alias("below"),
            "population",
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `with_cumulative_counts` output to a linearly interpolated percentile."""
    scaled_position = (F.col("population") - 1) * percent
    position = integer_divide(scaled_position, 100)
    fraction = F.max(scaled_position % 100)
    value = F.col(value_col).cast("bigint")
    lower = F.max(F.when(F.col("below") <= position, value))
    upper = F.max(F.when(F.col("below") <= position + 1, value))
    return (lower * 100 + (upper - lower) * fraction) / 100


def exceeds_percentile(percent: int) -> Column:
    """Return a predicate for `with_cumulative_counts` rows strictly above the given percentile."""
    return F.col("below") * 100 > (F.col("population") - 1) * percent


def compute_percentiles(
    histogram_df: DataFrame,
    value_col: str,
    percents: Mapping[str, int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per histogram group, with a column for each named percentile."""
    percentile_cols = [
        percentile(value_col, percent).alias(name) for name, percent in percents.items()
    ]
    return (
        with_cumulative_counts(histogram_df, value_col, group_cols)
        .groupBy(*group_cols)
        .agg(*percentile_cols)
    )
