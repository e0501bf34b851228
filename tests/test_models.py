"""Tests for clustering and rating models, using NumPy references and degenerate inputs."""

from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dinescope.models import ratings
from dinescope.models.clusters import (
    DISPLAY_NAMES,
    PROFILES,
    NeighbourhoodClusters,
    compute_elbow_curve,
    match_profiles,
)
from dinescope.models.features import (
    FEATURES,
    NEIGHBOURHOOD_KEYS,
    FeatureSpace,
    neighbourhood_features,
)
from dinescope.operators.kmeans import fit_kmeans
from dinescope.plans import loads, modelling
from dinescope.schema import FACT
from dinescope.sources.tables import read_table
from dinescope.warehouse.star import Star
from tests import brute_force
from tests.building import make_fact, build_star
from tests.comparing import assert_same_rows, run_specification, collect_tuples


@dataclass
class ClusteringResult:
    """The saved output of the clustering job on the sample tables."""

    folder: str
    members: pd.DataFrame

    def __post_init__(self):
        self.features = self.members[list(FEATURES)].to_numpy(float)
        self.points = brute_force.standardize(self.features)
        self.labels = self.members.cluster.to_numpy()
        self.means = brute_force.cluster_means(self.points, self.labels)

    def keyed(self, *columns) -> list[tuple]:
        return list(
            zip(self.members.neighbourhood, self.members.zone, *columns, strict=True)
        )


@pytest.fixture(scope="module")
def clustered(spark, sample, tmp_path_factory) -> ClusteringResult:
    output_dir = str(tmp_path_factory.mktemp("clusters"))
    return ClusteringResult(
        output_dir,
        modelling.cluster_neighbourhoods(spark, sample, output_dir).toPandas(),
    )


def assert_valid_clustering(
    points: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Validate k-means assignments and inertia, and return each point's distance to its centroid."""
    assert set(labels) == set(range(k))
    distances = brute_force.pairwise_distances(
        points, brute_force.cluster_means(points, labels)
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 1.02 * brute_force.best_inertia(points, k)
    return assigned_distances


def test_neighbourhood_clustering_is_valid(spark, sample, clustered):
    assert_valid_clustering(clustered.points, clustered.labels, 4)
    complete_features = run_specification(sample, "complete_features").select(
        *NEIGHBOURHOOD_KEYS, *FEATURES
    )
    assert_same_rows(
        clustered.keyed(*clustered.features.T), complete_features.fetchall()
    )
    sizes = [
        (c, n, len(clustered.labels)) for c, n in Counter(clustered.labels).items()
    ]
    assert_same_rows(read_table(spark, clustered.folder, "cluster_sizes"), sizes)
    assert_same_rows(modelling.cluster_sizes(spark, sample), sizes)


def test_elbow_curve_matches_reference_inertia(spark, sample, clustered):
    curve = collect_tuples(modelling.elbow_curve(spark, sample))
    points = clustered.points
    assert curve == [
        (k, len(points), pytest.approx(brute_force.best_inertia(points, k), rel=0.05))
        for k in range(2, 11)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_cluster_profiles_are_consistent_across_query_plans(spark, sample, clustered):
    def compute_mean(values: pd.Series) -> float:
        return float(
            round(sum(Fraction(str(value)) for value in values) / len(values), 2)
        )

    expected = [
        (
            cluster_id,
            DISPLAY_NAMES[cluster_id],
            len(group),
            *(compute_mean(group[name]) for name in FEATURES),
        )
        for cluster_id, group in clustered.members.groupby("cluster")
    ]
    assert collect_tuples(modelling.cluster_profiles(spark, sample)) == expected


@pytest.mark.parametrize(
    "report",
    [
        modelling.cluster_sizes,
        modelling.cluster_profiles,
        modelling.name_clusters_by_profile,
        modelling.cluster_top_members,
        modelling.cluster_zone_crosstab,
        modelling.cluster_silhouettes,
        modelling.cluster_plot_points,
    ],
)
def test_report_reads_saved_model_without_fact_table(spark, sample, clustered, report):
    assert_same_rows(report(spark, clustered.folder), report(spark, sample))


def test_top_members(spark, sample, clustered):
    ranked_pdf = clustered.members.sort_values(
        ["avg_votes", *NEIGHBOURHOOD_KEYS], ascending=[False, True, True]
    )
    expected = [
        (c, 5, " | ".join(group.neighbourhood[:5]))
        for c, group in ranked_pdf.groupby("cluster")
    ]
    assert_same_rows(modelling.cluster_top_members(spark, sample), expected)


def test_crosstab_includes_empty_cells(spark, awkward):
    members_pdf = modelling.cluster_neighbourhoods(spark, awkward).toPandas()
    counts = pd.crosstab(members_pdf.cluster, members_pdf.zone)
    assert (counts == 0).any(axis=None)
    expected = [
        (cluster, zone, n, counts[zone].sum(), n / counts[zone].sum())
        for (cluster, zone), n in counts.stack().items()
    ]
    assert_same_rows(modelling.cluster_zone_crosstab(spark, awkward), expected)


def test_silhouettes(spark, sample, clustered):
    expected_scores = brute_force.silhouette_values(clustered.points, clustered.labels)
    actual_df = modelling.cluster_silhouettes(spark, sample)
    assert_same_rows(actual_df, clustered.keyed(clustered.labels, expected_scores))


def test_pca_and_plot_points_match_numpy_svd(spark, sample, clustered):
    _, singular_values, axes = np.linalg.svd(clustered.points, full_matrices=False)
    projections = [
        clustered.points @ axis * np.sign(max(axis, key=abs)) for axis in axes[:2]
    ]
    explained_variance_pct = (
        100 * singular_values**2 / (singular_values**2).sum()
    ).round(1)
    assert_same_rows(
        modelling.pca_projection(spark, sample), clustered.keyed(*projections)
    )
    assert_same_rows(
        modelling.pca_explained_variance(spark, sample),
        enumerate(explained_variance_pct[:2], 1),
    )

    names = {
        r.cluster: r.name
        for r in modelling.name_clusters_by_profile(spark, sample).collect()
    }
    outliers = {
        row[:2] for row in run_specification(sample, "high_vote_outliers").fetchall()
    }
    is_outlier = [key in outliers for key in clustered.keyed()]
    cluster_ids = clustered.labels
    expected = clustered.keyed(
        *projections, cluster_ids, map(names.get, cluster_ids), is_outlier
    )
    assert_same_rows(modelling.cluster_plot_points(spark, sample), expected)
    assert names == dict(enumerate(DISPLAY_NAMES))
    assert (
        names[clustered.means[:, FEATURES.index("avg_cost")].argmax()]
        == "Premium Dining Hubs"
    )


@pytest.mark.parametrize("order", [[2, 0, 3, 1], [3, 1], [1, None, 0, 3, 2]])
def test_clusters_are_named_by_profile_not_by_id(order):
    names = [None if index is None else DISPLAY_NAMES[index] for index in order]
    centroids = np.array(
        [[PROFILES.get(name, {}).get(f, 0) for f in FEATURES] for name in names]
    )
    assert [name for name, _ in match_profiles(centroids)] == names


def test_saved_model_assigns_clusters_to_new_scrape_without_refitting(
    spark, sample, awkward, clustered, tmp_path, output
):
    modelling.assign_saved_clusters(spark, sample, output)
    assigned_df = modelling.assign_saved_clusters(spark, awkward, output)

    loads.load_star_schema(spark, awkward, str(tmp_path / "loaded"))
    new_pdf = run_specification(str(tmp_path / "loaded"), "complete_features").df()
    train_features = clustered.features
    points = (
        new_pdf[list(FEATURES)].to_numpy(float) - train_features.mean(axis=0)
    ) / train_features.std(axis=0)
    distances = brute_force.pairwise_distances(points, clustered.means)
    columns = (
        new_pdf.neighbourhood,
        new_pdf.zone,
        new_pdf.total_restaurants,
        distances.argmin(1),
        distances.min(1),
    )
    assert len(new_pdf) > 3
    assert_same_rows(assigned_df, zip(*columns, strict=True))


def test_three_collinear_neighbourhoods_yield_one_component_and_three_clusters(spark):
    facts = [make_fact(n, location_id=n, votes=10 * n) for n in (1, 2, 3)] * 5
    feature_space = FeatureSpace.of(neighbourhood_features(build_star(spark, facts)))
    assert collect_tuples(feature_space.explained_variance()) == [(1, 100.0), (2, 0.0)]
    assert {row.pc2 for row in feature_space.projection().collect()} == {0}
    assert collect_tuples(compute_elbow_curve(feature_space)) == [
        (2, 3, pytest.approx(1.5)),
        (3, 3, 0),
    ]
    singletons_df = (
        NeighbourhoodClusters.fit(feature_space)
        .silhouettes()
        .select("cluster", "silhouette")
    )
    assert_same_rows(singletons_df, [(0, 0.0), (1, 0.0), (2, 0.0)])


@pytest.mark.parametrize("tables_fixture", ["sample", "awkward"])
def test_listing_segments_and_rating_coefficients(spark, request, tables_fixture):
    source = request.getfixturevalue(tables_fixture)
    facts_pdf = run_specification(source, "measured_listings").df()
    matrix = facts_pdf.drop(columns="id").to_numpy(float)

    segments_pdf = modelling.segment_listings(spark, source).orderBy("id").toPandas()
    distances = assert_valid_clustering(
        brute_force.standardize(matrix), segments_pdf.segment.to_numpy(), 4
    )
    assert segments_pdf.id.tolist() == facts_pdf.id.tolist()
    assert segments_pdf.distance.to_numpy() == pytest.approx(distances, abs=1e-9)

    design_matrix = np.insert(matrix[:, :-1], 0, 1, axis=1)
    rating = matrix[:, -1]
    coefficients, [residual_sum_squares], _, _ = np.linalg.lstsq(design_matrix, rating)
    r_squared = 1 - residual_sum_squares / rating.var() / len(rating)
    names = ["intercept", *ratings.LISTING_TERMS]
    expected = [
        (*term, len(rating), r_squared)
        for term in zip(names, coefficients, strict=True)
    ]
    assert_same_rows(modelling.rating_drivers(spark, source), expected)


def test_segment_listings_passes_starts_and_seed_to_kmeans(spark, awkward):
    with mock.patch(
        "dinescope.models.segments.fit_kmeans", wraps=fit_kmeans
    ) as mock_fit:
        modelling.segment_listings(spark, awkward, clusters=3, starts=2, seed=7)
    assert mock_fit.call_args.args[2:] == ([3], 2, 7)


def test_coefficients_are_null_for_collinear_features(spark):
    def fit_regression(rating_fn, booking_fn) -> set[tuple]:
        facts = [
            make_fact(
                rating_fn(n),
                votes=n,
                avg_cost_for_two=n % 7,
                online_order_flag=n % 2 == 0,
            )
            | {"book_table_flag": booking_fn(n)}
            for n in range(40)
        ]
        return set(
            collect_tuples(
                ratings.fit_rating_drivers(build_star(spark, facts)).drop("term")
            )
        )

    assert fit_regression(lambda n: n % 5, lambda n: n % 2 == 1) == {(None, 40, None)}
    assert fit_regression(lambda n: 3.3, lambda n: n % 3 == 1) == {
        (3.3, 40, None),
        (0.0, 40, None),
    }


def test_predictions_beat_neighbourhood_mean_without_test_label_leakage(
    spark, sample, output
):
    predictions_df = modelling.predict_missing_ratings(spark, sample, output)
    facts_df = read_table(spark, sample, FACT)
    joined_pdf = predictions_df.join(
        facts_df.select("id", "location_id"), "id"
    ).toPandas()
    train_pdf = joined_pdf[joined_pdf.role == "train"]
    test_pdf = joined_pdf[joined_pdf.role == "test"]
    location_means = test_pdf.location_id.map(
        train_pdf.groupby("location_id").rating.mean()
    )
    baseline_rmse = np.sqrt(
        ((location_means.fillna(train_pdf.rating.mean()) - test_pdf.rating) ** 2).mean()
    )
    rmse = np.sqrt(((test_pdf.predicted_rating - test_pdf.rating) ** 2).mean())

    assert len(joined_pdf) == facts_df.count()
    assert joined_pdf.predicted_rating.between(0, 5).all()
    assert rmse < 0.97 * baseline_rmse
    metrics = read_table(spark, output, "prediction_error").first()
    assert (metrics.test_listings, metrics.rmse) == (len(test_pdf), pytest.approx(rmse))

    is_held_out = F.expr("id % 5 = 0 AND rating BETWEEN 0 AND 5")
    altered_df = facts_df.withColumn(
        "rating", F.when(is_held_out, 0).otherwise(F.col("rating"))
    )
    refit_predictions_df = ratings.predict_ratings(Star.of({FACT: altered_df}))
    assert_same_rows(refit_predictions_df.drop("rating"), predictions_df.drop("rating"))


def test_prediction_defaults_to_scale_midpoint_without_training_data(spark):
    star = build_star(
        spark, [make_fact(None, votes=None), make_fact(40.0, votes=-1), make_fact(id=5)]
    )
    predictions_df = ratings.predict_ratings(star).select("role", "predicted_rating")
    assert_same_rows(
        predictions_df, [("unlabelled", 2.5), ("unlabelled", 2.5), ("test", 2.5)]
    )
