"""Neighbourhood dining features and analyses of the standardized feature space."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.analytics.totals import (
    avg_cost,
    avg_rating,
    avg_votes,
    rollup_aggregates,
    totals,
)
from dinescope.functions.numbers import rounded_ratio
from dinescope.operators.moments import Moments
from dinescope.operators.neighbours import find_nearest_neighbours
from dinescope.operators.percentiles import build_histogram, compute_percentiles
from dinescope.schema import CUISINE, LOCATION
from dinescope.sources.scratch import checkpoint
from dinescope.sources.tables import create_local_dataframe
from dinescope.warehouse.star import Star

NEIGHBOURHOOD_KEYS = tuple(LOCATION.texts)
FEATURES = (
    "avg_rating",
    "avg_votes",
    "avg_cost",
    "pct_online_order",
    "pct_book_table",
    "cuisine_diversity",
)

# Below this many rated listings a neighbourhood's means are mostly noise.
MIN_LISTINGS = 5
PLOTTED_COMPONENTS = 2
OUTLIER_PERCENTILE = 85


def neighbourhood_features(star: Star, min_listings: int = MIN_LISTINGS) -> DataFrame:
    """Aggregate rated listings into features per neighbourhood. Shares range from 0 to 1."""
    cuisine_totals = star.label_totals(
        totals(star.rated_facts, LOCATION.key, CUISINE.key), LOCATION
    )
    return _aggregate_features(cuisine_totals, CUISINE.key, min_listings)


def build_incoming_features(
    facts: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Build neighbourhood features from incoming facts, which have labels instead of keys."""
    cuisine_totals = totals(
        facts.dropna(subset="rating"), *NEIGHBOURHOOD_KEYS, CUISINE.label
    )
    return _aggregate_features(cuisine_totals, CUISINE.label, min_listings)


def drop_incomplete_features(features: DataFrame) -> DataFrame:
    """Drop neighbourhoods with a missing value in any feature."""
    return features.dropna(subset=FEATURES)


def high_vote_outliers(
    features: DataFrame, percentile: int = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return neighbourhoods whose average votes exceed a percentile, along with that threshold."""
    votes = checkpoint(
        drop_incomplete_features(features).select(*NEIGHBOURHOOD_KEYS, "avg_votes")
    )
    with_threshold = votes.withColumn("threshold", vote_threshold(votes, percentile))
    return with_threshold.filter("avg_votes > threshold")


def vote_threshold(features: DataFrame, percentile: int = OUTLIER_PERCENTILE) -> Column:
    """Return a percentile of `avg_votes` across neighbourhoods as a scalar subquery."""
    return compute_percentiles(
        build_histogram(features, "avg_votes"), "avg_votes", {"cut": percentile}
    ).scalar()


@dataclass(frozen=True)
class FeatureSpace:
    """Neighbourhoods with complete features, standardized so that no feature dominates."""

    rows: DataFrame
    moments: Moments

    @classmethod
    def of(cls, features: DataFrame) -> "FeatureSpace":
        """Build the space from checkpointed features so the source facts are read only once."""
        complete_features = checkpoint(drop_incomplete_features(features))
        return cls(complete_features, Moments.of(complete_features, FEATURES))

    def points(self) -> DataFrame:
        """Return the rows with their standardized features in a `vector` column."""
        return self.rows.withColumn("vector", self.moments.scaler().vector())

    def standardized(self) -> DataFrame:
        """Return the neighbourhood keys and one `z_` column per standardized feature."""
        scaled = self.rows.select(*NEIGHBOURHOOD_KEYS, *self.moments.scaler().columns())
        return scaled.toDF(*NEIGHBOURHOOD_KEYS, *(f"z_{name}" for name in FEATURES))

    def plot_coordinates(self) -> list[Column]:
        """Project `vector` onto the leading principal components as `pc1` and `pc2`."""
        _, axes = self.moments.principal_components()
        return [
            sum(F.col("vector")[i] * loading for i, loading in enumerate(axis)).alias(
                f"pc{component}"
            )
            for component, axis in enumerate(
                axes[:PLOTTED_COMPONENTS].tolist(), start=1
            )
        ]

    def projection(self) -> DataFrame:
        """Return each neighbourhood with its `plot_coordinates`."""
        return self.points().select(*NEIGHBOURHOOD_KEYS, *self.plot_coordinates())

    def explained_variance(self) -> DataFrame:
        """Return each plotted component's percentage of total variance; null if the total is 0."""
        variances = self.moments.principal_components()[0].tolist()
        total_variance = sum(variances)
        percentages = [
            (
                component,
                round(100 * variance / total_variance, 1) if total_variance else None,
            )
            for component, variance in enumerate(
                variances[:PLOTTED_COMPONENTS], start=1
            )
        ]
        return create_local_dataframe(
            self.rows.sparkSession, percentages, "component int, variance_pct double"
        )

    def variance_between_zones(self) -> DataFrame:
        """Return the share of variance explained by zone, per scaled feature and overall (`all`).

        The share is null when the variance is zero. Only per-zone sums are shuffled.
        """
        scaled = dict(zip(FEATURES, self.moments.scaler().columns(), strict=True))
        zone_totals = self.rows.groupBy("zone").agg(
            F.count("*").alias("size"),
            *(F.sum(value).alias(f"sum_{name}") for name, value in scaled.items()),
            *(
                F.sum(value * value).alias(f"squares_{name}")
                for name, value in scaled.items()
            ),
        )

        def explained_share(label: str, names: Sequence[str]) -> Column:
            grand_mean_ss = sum(
                F.sum(f"sum_{name}") ** 2 / F.sum("size") for name in names
            )
            zone_means_ss = sum(
                F.sum(F.col(f"sum_{name}") ** 2 / F.col("size")) for name in names
            )
            total_ss = sum(F.sum(f"squares_{name}") for name in names) - grand_mean_ss
            ratio = F.least(
                F.greatest((zone_means_ss - grand_mean_ss) / total_ss, F.lit(0.0)),
                F.lit(1.0),
            )
            return F.struct(
                F.lit(label).alias("feature"),
                F.when(total_ss > 0, ratio).alias("explained_share"),
            )

        shares = F.array(
            *(explained_share(name, [name]) for name in FEATURES),
            explained_share("all", FEATURES),
        )
        summary = zone_totals.agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("points"),
            F.count("*").alias("zones"),
            shares.alias("shares"),
        )
        exploded = summary.select("points", "zones", F.inline("shares"))
        return exploded.select("feature", "points", "zones", "explained_share")

    def most_similar(self, limit: int = 5) -> DataFrame:
        """Find each neighbourhood's nearest neighbours in feature space, regardless of location."""
        nearest = find_nearest_neighbours(
            self.points().select(*NEIGHBOURHOOD_KEYS, "vector"),
            NEIGHBOURHOOD_KEYS,
            limit,
        )
        neighbour_cols = (
            F.col(f"neighbour.{key}").alias(f"similar_{key}")
            for key in NEIGHBOURHOOD_KEYS
        )
        return nearest.select(
            *NEIGHBOURHOOD_KEYS, "position", *neighbour_cols, "distance"
        )


def _aggregate_features(
    cuisine_totals: DataFrame, cuisine_col: str, min_listings: int
) -> DataFrame:
    return (
        cuisine_totals.groupBy(*NEIGHBOURHOOD_KEYS)
        .agg(
            *rollup_aggregates(),
            F.count_distinct(cuisine_col).alias("cuisine_diversity"),
        )
        .filter(F.col("listings") >= min_listings)
        .select(
            *NEIGHBOURHOOD_KEYS,
            F.col("listings").alias("total_restaurants"),
            avg_rating(),
            avg_votes(),
            avg_cost(),
            rounded_ratio("online_listings", "listings", 2).alias("pct_online_order"),
            rounded_ratio("bookable_listings", "listings", 2).alias("pct_book_table"),
            "cuisine_diversity",
        )
    )
