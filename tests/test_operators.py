"""Tests for generic operators against window functions, NumPy and brute-force references."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dinescope.operators import lloyd
from dinescope.operators.components import connected_components
from dinescope.operators.joins import lookup_join
from dinescope.operators.kmeans import fit_kmeans, with_cluster
from dinescope.operators.moments import Moments
from dinescope.operators.neighbours import find_nearest_neighbours
from dinescope.operators.ordering import with_ntile, with_row_number
from dinescope.operators.percentiles import build_histogram, compute_percentiles
from dinescope.operators.silhouettes import silhouettes
from dinescope.operators.spelling import fuzzy_join
from tests.brute_force import pairwise_distances, edit_distance, silhouette_values
from tests.comparing import assert_same_rows, collect_tuples


def make_dataframe(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN NULL WHEN 2 THEN 7 ELSE id END AS key"
    )
    df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 60_000, 3).selectExpr("id AS key", "-id AS value")

    def checksum(joined_df):
        return joined_df.selectExpr("count(*)", "sum(hash(*))").first()

    assert checksum(lookup_join(df, lookup_df, "key", how)) == checksum(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", ["6", "NULL"])
def test_salted_join_reduces_skew_from_duplicate_rows(spark, settings, hot_key):
    settings({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(0, 90_000, 1, 32).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(df, lookup_df, "key", "left")) < 1 / 6


@pytest.mark.usefixtures("as_if_large")
def test_row_number_distributes_single_group_across_tasks(spark):
    df = spark.range(20_000).selectExpr("'all' AS part", "19999 - id AS id")
    numbered_df = with_row_number(df, ["part"], ["id"])
    assert (
        numbered_df.where("row_number = id + 1 AND group_size = 20000").count()
        == 20_000
    )
    assert largest_partition_share(numbered_df) < 0.4


def test_ntile_matches_window_function_for_every_group_size(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1, 30).selectExpr(
        "nullif(id, 5) AS part", "explode(sequence(1, id)) AS x"
    )
    expected_df = df.withColumn(
        "tile", F.ntile(4).over(Window.partitionBy("part").orderBy("x"))
    )
    actual_df = with_ntile(df.repartition(3), ["part"], ["x"], 4, "tile")
    assert collect_tuples(actual_df) == collect_tuples(expected_df.orderBy("part", "x"))


def test_percentiles_interpolate_like_numpy_across_buckets(spark):
    rng = Random(2)
    pool = [-(2**31), -70_000, -1, 0, 1, 65_535, 65_536, 200_000, 2**31 - 1]
    groups = {size: rng.choices(pool, k=size) for size in range(1, 25)} | {
        None: [1, 2, 3, 10]
    }
    rows = [
        (group_key, value)
        for group_key, values in groups.items()
        for value in [*values, None]
    ]
    histogram = build_histogram(
        spark.createDataFrame(rows, "part int, x int"), "x", ["part"]
    )
    percentiles = {f"p{percent}": percent for percent in (0, 25, 50, 90, 100)}
    expected = [
        (g, *np.percentile(v, list(percentiles.values())).round(2))
        for g, v in groups.items()
    ]
    assert_same_rows(
        compute_percentiles(histogram, "x", percentiles, ["part"]), expected
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = Random(4)
    strings = {"".join(rng.choices("ab\N{STEAMING BOWL}", k=n % 9)) for n in range(200)}
    for _ in range(100):
        chars = list("harbour road")
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(["", "r", "x"])
        strings.add("".join(chars))
    actual_df = fuzzy_join(
        make_dataframe(spark, a=sorted(strings)),
        "a",
        make_dataframe(spark, b=sorted(strings)),
        "b",
        max_edits,
    )
    all_pairs = {(a, b, edit_distance(a, b)) for a, b in product(strings, repeat=2)}
    assert set(collect_tuples(actual_df)) == {
        pair for pair in all_pairs if pair[2] <= max_edits
    }


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-9, -9)]
    components_df = connected_components(
        spark.createDataFrame(chain + star + cycle, ["a", "b"])
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [(0, 300, 301), (1000, 1199, 200), (-3, -1, 3), (-9, -9, 1)]
    assert_same_rows(summary_df.drop("component"), expected)


@pytest.mark.parametrize("shape", ["scattered", "grid with ties", "fewer than k"])
def test_nearest_neighbours_match_brute_force(spark, shape):
    rng = np.random.default_rng(6)
    matrix = {
        "scattered": rng.standard_cauchy((500, 4)),
        "grid with ties": np.vstack(
            [rng.integers(0, 5, (300, 3)) / 10, np.zeros((150, 3))]
        ),
        "fewer than k": np.array([[0.0], [0.0], [2.0]]),
    }[shape]
    points_df = make_dataframe(spark, key=range(len(matrix)), vector=matrix.tolist())
    expected = []
    for key, distances in enumerate(pairwise_distances(matrix, matrix)):
        neighbours = sorted(
            (round(distance, 9), other)
            for other, distance in enumerate(distances)
            if other != key
        )
        expected += [
            (key, rank, other, distances[other])
            for rank, (_, other) in enumerate(neighbours[:5], 1)
        ]
    actual_df = find_nearest_neighbours(points_df, ["key"], 5, cell_size=8)
    assert_same_rows(
        actual_df.select("key", "position", "neighbour.key", "distance"), expected
    )


def test_silhouettes_match_brute_force_across_multiple_blocks(spark):
    rng = np.random.default_rng(8)
    matrix = rng.integers(0, 4, (90, 3)) / 1
    labels = np.append(rng.integers(0, 2, 89), 2)
    points_df = make_dataframe(
        spark, key=range(90), vector=matrix.tolist(), cluster=labels.astype("int32")
    )
    actual_df = silhouettes(points_df, ["key"], np.bincount(labels), block_size=7)
    assert_same_rows(
        actual_df.drop("cluster"), enumerate(silhouette_values(matrix, labels))
    )


def test_moments_are_numerically_stable_for_small_variance_and_large_mean(spark):
    moments = Moments.of(
        make_dataframe(spark, x=[1e12 + n for n in (1, 2, 3)], y=[0.1] * 3), ["x", "y"]
    )
    assert moments.covariance.tolist() == [[pytest.approx(2 / 3), 0], [0, 0]]


def test_kmeans_recovers_true_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(9)
    true_labels = np.repeat(range(4), [1200, 900, 600, 300])
    true_centroids = np.array([[0, 0], [0, 20], [20, 0], [20, 20]])
    x, y = (true_centroids[true_labels] + rng.normal(size=(3000, 2))).T
    df = make_dataframe(spark, x=x, y=y, planted=true_labels)
    scaler = Moments.of(df, ["x", "y"]).scaler()

    model, refit_model = (fit_kmeans(df.repartition(n), scaler, [4])[4] for n in (1, 5))

    assigned_df = with_cluster(
        df.withColumn("vector", scaler.vector()), model.centres, model.means
    )
    assert assigned_df.where("cluster != planted").isEmpty()
    assert assigned_df.selectExpr("sum(pow(distance, 2))").first()[0] == pytest.approx(
        model.inertia
    )
    assert refit_model.means == pytest.approx(model.means)


def test_kmeans_finds_outlier_cluster_that_uniform_sampling_would_miss(spark):
    df = spark.range(30_000).selectExpr("randn(1) AS x", "double(id < 3) AS rare")
    model = fit_kmeans(df, Moments.of(df, ["x", "rare"]).scaler(), [3])[3]
    assert model.sizes[-1] == 3


def test_all_kmeans_runs_converge_on_full_dataset_regardless_of_batch_size(
    spark, settings
):
    df = spark.range(9000).selectExpr(
        "randn(1) + id % 3 * 4 AS x", "randn(2) + id % 3 * 2 AS y"
    )
    scaler = Moments.of(df, ["x", "y"]).scaler()
    baseline_model = fit_kmeans(df, scaler, [3], starts=4, seed=7)[3]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    small_batch_model = fit_kmeans(df, scaler, [3], starts=4, seed=7)[3]

    assert baseline_model.unconverged == small_batch_model.unconverged == 0
    assert small_batch_model.sizes.sum() == 9000
    assert small_batch_model.centres == pytest.approx(baseline_model.centres)


def test_kmeans_avoids_grouped_map_udfs_even_for_small_inputs(spark, monkeypatch):
    df = make_dataframe(spark, x=[0.0, 1.0, 2.0, 10.0, 11.0])
    scaler = Moments.of(df, ["x"]).scaler()
    for name in ("applyInArrow", "applyInPandas"):
        monkeypatch.setattr(
            type(df.groupBy()), name, lambda *_: pytest.fail("points gathered")
        )
    assert fit_kmeans(df, scaler, [2], starts=2)[2].sizes.tolist() == [3, 2]


def test_kmeans_reports_unconverged_runs(spark, caplog):
    df = spark.range(500).selectExpr("randn(1) AS x")
    model = fit_kmeans(df, Moments.of(df, ["x"]).scaler(), [5], starts=3, max_passes=1)[
        5
    ]
    assert model.unconverged == 3
    assert "3 of 3 starts" in caplog.text


def test_empty_cluster_is_reinitialized(monkeypatch):
    monkeypatch.setattr(lloyd, "_seed", lambda *_: {(2, 0): np.array([[5.0], [999.0]])})
    keys = np.random.default_rng(0).integers(2**63, size=4).astype(np.uint64)
    points = lloyd.Batch(np.array([[0.0], [1.0], [10.0], [11.0]]), np.ones(4), keys)
    [run] = lloyd.run_lloyd(points, [2], [0], seed=0, max_passes=10)
    assert run.converged and sorted(run.centres.ravel()) == [0.5, 10.5]


def test_kmeans_caps_cluster_count_at_number_of_distinct_points(spark):
    df = make_dataframe(spark, x=[1.0, 1.0, 1.0, 5.0, 5.0, 9.0])
    model = fit_kmeans(df, Moments.of(df, ["x"]).scaler(), [4])[4]
    assert (model.sizes.tolist(), model.inertia) == ([3, 2, 1], 0)
