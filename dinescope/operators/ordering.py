"""Row numbers, ntiles and ranks for groups too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinescope.functions.numbers import integer_divide
from dinescope.operators.joins import fits_broadcast, lookup_join
from dinescope.sources.scratch import checkpoint, materialize


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add a 1-based `row_number` within each group, plus `group_size`.

    A single range shuffle produces balanced, sorted partitions regardless of group size. Only the
    row counts per group and partition go through a window, to compute each partition's offset.
    `order_by` should uniquely order the rows within a group.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(
        df.orderBy(*group_cols, *order_by).withColumns(position_cols)
    )

    join_key = F.struct("_slice", *group_cols).alias("_run")
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")
    offsets_df = materialize(
        sorted_df.groupBy("_slice", *group_cols)
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            join_key,
            (preceding_rows - F.col("first_row") + 1).alias("_shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )

    keyed_df = sorted_df.select("*", join_key)
    if fits_broadcast(offsets_df):
        joined_df = keyed_df.join(F.broadcast(offsets_df), "_run")
    else:
        joined_df = keyed_df.join(offsets_df, "_run").orderBy("_row")
    row_number = (F.col("_row") + F.col("_shift")).alias("row_number")
    return joined_df.select(*df.columns, row_number, "group_size")


def with_ntile(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    num_tiles: int,
    output_col: str,
) -> DataFrame:
    """Sort the rows and split each group into equal tiles; earlier tiles get the remainder."""
    row_index = F.col("row_number") - 1
    group_size = F.col("group_size")
    base_size = integer_divide(group_size, num_tiles)
    num_large_tiles = group_size % num_tiles
    tile_index = F.when(
        row_index < num_large_tiles * (base_size + 1),
        integer_divide(row_index, base_size + 1),
    ).otherwise(integer_divide(row_index - num_large_tiles, base_size))
    numbered_df = with_row_number(df, group_cols, order_by)
    return numbered_df.select(
        *df.columns, (tile_index + 1).cast("int").alias(output_col)
    )


def with_ranks(
    df: DataFrame, key_col: str, measures: Mapping[str, str], bounded_by: DataFrame
) -> DataFrame:
    """Add a descending, nulls-first rank for each entry of `measures` (rank name to column).

    Ties share a rank and leave a gap. `key_col` must be unique, and `bounded_by` must have at
    least as many rows as `df`. If `bounded_by` is small enough to broadcast, a single window
    computes the ranks; otherwise the rows are numbered in parallel.
    """
    use_window = fits_broadcast(bounded_by)
    for rank_col, measure_col in measures.items():
        sort_order = F.desc_nulls_first(measure_col)
        if use_window:
            rank = F.rank().over(Window.orderBy(sort_order))
            df = df.withColumn(rank_col, rank.cast("bigint"))
        else:
            numbered_df = with_row_number(df, [], [sort_order, key_col])
            numbered_df = numbered_df.withColumn("_value", F.struct(measure_col))
            ranks_df = numbered_df.groupBy("_value").agg(
                F.min("row_number").alias(rank_col)
            )
            df = lookup_join(numbered_df, ranks_df, "_value").select(
                *df.columns, rank_col
            )
    return df


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `position`.

    Spark applies the limit in every task before the shuffle, so a skewed group stays small.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
