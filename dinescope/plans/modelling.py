"""Clustering and rating models built on the warehouse in the `source` directory.

Fitting is deterministic, so neighbourhood cluster ids are consistent across jobs. The best of
`starts` k-means runs is kept. Cluster reports also accept the output of `cluster_neighbourhoods`
as `source`, in which case they describe that saved fit without reading the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.models import cluster_reports, features, ratings, segments
from dinescope.models import clusters as clustering
from dinescope.models.clusters import (
    ASSIGNMENTS_TABLE,
    DISPLAY_NAMES,
    FIT_TABLES,
    NeighbourhoodClusters,
    SavedClusters,
)
from dinescope.models.features import FeatureSpace
from dinescope.operators.kmeans import DEFAULT_SEED, DEFAULT_STARTS
from dinescope.plans.folders import cleaned_scrape
from dinescope.schema import FACT
from dinescope.sources.scratch import leaves_no_scratch, new_scratch_path
from dinescope.sources.tables import (
    has_table,
    read_table,
    replacing,
    write_table,
    write_tables,
)
from dinescope.warehouse.screening import build_incoming_facts
from dinescope.warehouse.star import Star


def neighbourhood_features(
    spark: SparkSession, source: str, min_listings: int = features.MIN_LISTINGS
) -> DataFrame:
    """Compute six dining features per neighbourhood, sorted by descending restaurant count."""
    features_df = features.neighbourhood_features(
        Star.read(spark, source), min_listings
    )
    return features_df.orderBy(
        F.desc("total_restaurants"), *features.NEIGHBOURHOOD_KEYS
    )


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Scale the neighbourhood features to zero mean and unit standard deviation."""
    return _load_feature_space(spark, source).standardized()


def high_vote_outliers(
    spark: SparkSession, source: str, percent: int = features.OUTLIER_PERCENTILE
) -> DataFrame:
    """Find the neighbourhoods with unusually high votes per listing."""
    features_df = features.neighbourhood_features(Star.read(spark, source))
    return features.high_vote_outliers(features_df, percent)


def pca_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project each neighbourhood's features onto the first two principal components."""
    return _load_feature_space(spark, source).projection()


def pca_explained_variance(spark: SparkSession, source: str) -> DataFrame:
    """Return the feature variance explained by the first two principal components."""
    return _load_feature_space(spark, source).explained_variance()


def variance_explained_by_zone(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of neighbourhood feature variance explained by zone, from 0 to 1."""
    return _load_feature_space(spark, source).variance_between_zones()


def similar_neighbourhoods(
    spark: SparkSession, source: str, limit: int = 5
) -> DataFrame:
    """Return each neighbourhood's nearest neighbours by dining features."""
    return _load_feature_space(spark, source).most_similar(limit)


def elbow_curve(
    spark: SparkSession,
    source: str,
    max_clusters: int = 10,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the neighbourhoods for each k from 2 to `max_clusters`, to help choose k."""
    return clustering.compute_elbow_curve(
        _load_feature_space(spark, source), range(2, max_clusters + 1), starts, seed
    )


@leaves_no_scratch
def cluster_neighbourhoods(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clusters: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the neighbourhoods by dining pattern.

    Writes `cluster_assignments`, `cluster_sizes`, `cluster_settings` and the model used by
    `assign_saved_clusters`.
    """
    fit_tables = clustering.fit_cluster_tables(
        _load_feature_space(spark, source), clusters, starts, seed
    )
    return write_tables(fit_tables, output or new_scratch_path(spark, "clusters"))[
        ASSIGNMENTS_TABLE
    ]


@leaves_no_scratch
def publish_cluster_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clusters: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the clusters once, write the fit and five reports, and return a combined overview.

    Reports are derived only from the saved fit. If `source` holds a saved fit and no warehouse,
    that fit is reused with its own settings, and `source` may equal `output`. The fit and reports
    are swapped in together, so an interrupted run never leaves them out of sync.
    """
    output = output or new_scratch_path(spark, "clusters")
    with replacing(spark, output) as staging_path:
        if _is_stored_fit(spark, source):
            fit_tables = {name: read_table(spark, source, name) for name in FIT_TABLES}
        else:
            fit_tables = clustering.fit_cluster_tables(
                _load_feature_space(spark, source), clusters, starts, seed
            )
        write_tables(fit_tables, staging_path)
        write_tables(
            cluster_reports.build_report_tables(
                NeighbourhoodClusters.load(spark, staging_path)
            ),
            staging_path,
        )
    return cluster_reports.read_overview(spark, output)


def cluster_sizes(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count the members of each cluster without saving the fit, to evaluate a choice of k."""
    return _load_or_fit_clusters(spark, source, clusters, starts, seed).sizes()


def cluster_profiles(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    names: Sequence[str] = DISPLAY_NAMES,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each cluster's size and feature means, labelled with `names` in cluster id order."""
    return _load_or_fit_clusters(spark, source, clusters, starts, seed).profiles(names)


def name_clusters_by_profile(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each cluster the display name that matches its profile, regardless of cluster id."""
    return _load_or_fit_clusters(spark, source, clusters, starts, seed).fitting_names()


def cluster_top_members(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    limit: int = 5,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per cluster listing its most-voted neighbourhoods."""
    return _load_or_fit_clusters(spark, source, clusters, starts, seed).top_members(
        limit
    )


def cluster_zone_crosstab(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count neighbourhoods by cluster and zone, to see whether dining patterns follow geography."""
    return _load_or_fit_clusters(spark, source, clusters, starts, seed).zone_crosstab()


def cluster_silhouettes(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the silhouette score of each neighbourhood."""
    return _load_or_fit_clusters(spark, source, clusters, starts, seed).silhouettes()


def cluster_plot_points(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each neighbourhood's coordinates, cluster name and label flag for the cluster plot."""
    return _load_or_fit_clusters(spark, source, clusters, starts, seed).plot_points()


def assign_saved_clusters(
    spark: SparkSession, source: str, model: str | None = None, zones: str | None = None
) -> DataFrame:
    """Assign the neighbourhoods of the scrape in `source` to the clusters saved at path `model`.

    If no model is saved there yet, one is first fitted to the warehouse in `source`.
    """
    model = model or new_scratch_path(spark, "cluster-model")
    if not SavedClusters.exists(spark, model):
        write_tables(
            NeighbourhoodClusters.fit(
                _load_feature_space(spark, source)
            ).model_tables(),
            model,
        )
    features_df = features.build_incoming_features(
        build_incoming_facts(cleaned_scrape(spark, source, zones))
    )
    return SavedClusters.load(spark, model).assign(features_df)


def segment_listings(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the listings into market segments by rating, votes, cost and services."""
    return segments.segment_listings(Star.read(spark, source), clusters, starts, seed)


def rating_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how services, votes and cost each relate to rating, controlling for the others."""
    return ratings.fit_rating_drivers(Star.read(spark, source))


@leaves_no_scratch
def predict_missing_ratings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict a rating for every listing, rated or not, and write it to `predicted_ratings`.

    20% of rated listings are held out from training; `prediction_error` reports the holdout error.
    """
    output = output or new_scratch_path(spark, "ratings")
    predictions_df = ratings.predict_ratings(Star.read(spark, source))
    saved_df = write_table(predictions_df, output, "predicted_ratings")
    write_table(ratings.compute_holdout_error(saved_df), output, "prediction_error")
    return saved_df


def _load_feature_space(spark: SparkSession, source: str) -> FeatureSpace:
    return FeatureSpace.of(features.neighbourhood_features(Star.read(spark, source)))


def _load_or_fit_clusters(
    spark: SparkSession, source: str, clusters: int, starts: int, seed: int
) -> NeighbourhoodClusters:
    """Load the saved fit if `source` has one and no fact table; otherwise fit new clusters."""
    if _is_stored_fit(spark, source):
        return NeighbourhoodClusters.load(spark, source)
    return NeighbourhoodClusters.fit(
        _load_feature_space(spark, source), clusters, starts, seed
    )


def _is_stored_fit(spark: SparkSession, source: str) -> bool:
    return not has_table(spark, source, FACT.name) and has_table(
        spark, source, ASSIGNMENTS_TABLE
    )
