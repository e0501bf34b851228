"""Fixed-memory approximate aggregates, sized to meet the jobs' documented error bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# This many counters bound the frequency error at 0.04% of the total count.
_MAX_ITEMS_TRACKED = 10_000
# Leaves headroom for a cluster that scales up after the job has started.
_MIN_TASKS = 2_000


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce a very large table to a few partitions per core, without a shuffle.

    Each task emits one sketch per group, and a single task merges them. Coalescing makes the number
    of sketches scale with cluster size rather than data size.
    """
    return df.coalesce(
        max(2 * df.sparkSession.sparkContext.defaultParallelism, _MIN_TASKS)
    )


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed so empty strings aren't skipped."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )


def estimated_percentile(value: Column | str, fractions: float | list[float]) -> Column:
    """Return the approximate percentile for a fraction, or an array for a list of fractions."""
    return F.percentile_approx(value, fractions, _PERCENTILE_ACCURACY)


def estimated_most_frequent(value: Column | str, limit: int) -> Column:
    """Return the approximate top-k most frequent values as an array of (`item`, `count`)."""
    return F.call_function(
        "approx_top_k", value, F.lit(limit), F.lit(_MAX_ITEMS_TRACKED)
    )
