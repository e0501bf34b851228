"""Listing-level market segmentation."""

from pyspark.sql import DataFrame

from dinescope.models.ratings import LISTING_TERMS, measured_listings
from dinescope.operators.kmeans import (
    DEFAULT_SEED,
    DEFAULT_STARTS,
    fit_kmeans,
    with_cluster,
)
from dinescope.operators.moments import Moments
from dinescope.warehouse.star import Star


def segment_listings(
    star: Star,
    num_segments: int = 4,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster listings by rating, votes, cost and services; `distance` is to the segment's mean."""
    listings = measured_listings(star)
    scaler = Moments.of(listings, ["rating", *LISTING_TERMS]).scaler()
    clustering = fit_kmeans(listings, scaler, [num_segments], starts, seed)[
        num_segments
    ]
    points = listings.withColumn("vector", scaler.vector())
    assignments = with_cluster(points, clustering.centres, clustering.means)
    return assignments.selectExpr("id", "cluster AS segment", "distance")
