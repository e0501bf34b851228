"""Helpers for materializing intermediate results and computing prefix sums."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinescope.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Several copies of each Arrow batch are held off-heap and in the Python worker, so Spark's
# default of 64 MB would cost hundreds of megabytes per core.
_ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

# A row can be several megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query built and run in this context as soon as it ends."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def store(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and delete its shuffle files, which are no longer needed."""
    with shuffle_cleanup(df.sparkSession), _temporary_conf(
        df.sparkSession, *_ARROW_BATCH_BYTES
    ):
        return materialize(df, _PARQUET_OPTIONS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_prefix_sum(
    df: DataFrame,
    amount: Column,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `amount` within each group.

    Range partitioning keeps partitions balanced even with skewed groups or many duplicate rows.
    One window runs within each partition, and another over each group's per-partition totals.
    Sampling the range boundaries evaluates `df` a second time, so it should be cheap to compute.
    """
    range_keys = [*partition_by, *order_by, "_origin"]
    partitioned = store(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*range_keys)
        .withColumn(
            "_run", F.struct(F.spark_partition_id().alias("_slice"), *partition_by)
        )
    )

    def sum_preceding(column: Column, window: Window) -> Column:
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    group_window = Window.partitionBy(
        *(F.col("_run")[key] for key in partition_by)
    ).orderBy("_run._slice")
    offsets = (
        partitioned.groupBy("_run")
        .agg(F.sum(amount).alias("total"))
        .select("_run", sum_preceding(F.col("total"), group_window).alias("_offset"))
    )
    local_sum = sum_preceding(amount, Window.partitionBy("_run").orderBy(*order_by))
    return partitioned.join(offsets, "_run").select(
        *df.columns, (F.col("_offset") + local_sum).alias(name)
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
