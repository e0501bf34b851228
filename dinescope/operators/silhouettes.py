"""Exact silhouette scores using Euclidean distance.

Unlike MLlib's mean squared distance, the mean Euclidean distance can't be derived from cluster
aggregates: it needs all pairwise distances. These are computed tile by tile and summed immediately,
so each task holds two bounded blocks of points and pairs are never materialized as rows.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.operators.geometry import squared_distances, to_lists, to_matrix


def silhouettes(
    points_df: DataFrame,
    key_cols: Sequence[str],
    cluster_sizes: Sequence[float],
    block_size: int = 1024,
) -> DataFrame:
    """Return the key columns, `cluster` and `silhouette` of each point, given the cluster sizes."""
    num_clusters = len(cluster_sizes)
    if num_clusters < 2:
        return points_df.select(*key_cols, "cluster", F.lit(0.0).alias("silhouette"))

    def sum_distances_by_cluster(tile: pa.Table) -> pa.Table:
        is_query = tile["asks"].to_numpy()
        cluster_ids = tile["cluster"].to_numpy()
        matrix = to_matrix(tile["vector"])
        distances = np.sqrt(squared_distances(matrix[is_query], matrix[~is_query]))
        sums = distances @ np.eye(num_clusters)[cluster_ids[~is_query]]
        return (
            tile.filter(is_query)
            .select([*key_cols, "cluster"])
            .append_column("sums", to_lists(sums))
        )

    num_blocks = math.ceil(sum(cluster_sizes) / block_size)
    output_schema = points_df.select(*key_cols, "cluster").schema.add(
        "sums", points_df.schema["vector"].dataType
    )
    total_sums = F.array(
        *(F.sum(F.col("sums")[index]) for index in range(num_clusters))
    )
    distance_sums_df = (
        points_df.withColumn(
            "own", F.pmod(F.xxhash64(*key_cols), F.lit(num_blocks)).cast("int")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .selectExpr(
            *key_cols,
            "cluster",
            "vector",
            "stack(2, true, own, other, false, other, own) AS (asks, tile_row, tile_column)",
        )
        .groupBy("tile_row", "tile_column")
        .applyInArrow(sum_distances_by_cluster, output_schema.toNullable())
        .groupBy(*key_cols, "cluster")
        .agg(total_sums.alias("sums"))
    )

    cluster_id = F.col("cluster")
    sizes = F.lit([float(count) for count in cluster_sizes])
    intra_dist = F.try_divide(F.col("sums")[cluster_id], sizes[cluster_id] - 1)
    nearest_dist = F.array_min(
        F.transform("sums", lambda total, c: F.when(c != cluster_id, total / sizes[c]))
    )
    silhouette = F.try_divide(
        nearest_dist - intra_dist, F.greatest(intra_dist, nearest_dist)
    )
    return distance_sums_df.select(
        *key_cols, "cluster", F.coalesce(silhouette, F.lit(0.0)).alias("silhouette")
    )
