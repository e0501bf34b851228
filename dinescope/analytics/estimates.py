"""Approximate queries using mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.analytics.reports import filter_by_votes_and_rating
from dinescope.analytics.totals import mean_rating, total_aggregates
from dinescope.functions.sketches import (
    distinct_sketch,
    estimated_percentile,
    coalesce_for_sketches,
)
from dinescope.schema import LOCATION, RESTAURANT
from dinescope.warehouse.star import Star

PERCENTS = (25, 50, 75, 90)


def zone_percentiles(star: Star) -> DataFrame:
    """Estimate the quartiles and 90th percentile of cost and votes per zone."""
    measures = ["avg_cost_for_two", "votes"]
    labelled = star.label(star.facts.select(LOCATION.key, *measures), LOCATION)
    estimates = estimated_percentile("value", [percent / 100 for percent in PERCENTS])
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTS)), "estimates")
    return (
        coalesce_for_sketches(labelled)
        .unpivot("zone", measures, "measure", "value")
        .dropna(subset="value")
        .groupBy("zone", "measure")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "zone",
            "measure",
            "n",
            F.explode(percentile_map).alias("percent", "approx_value"),
        )
        .select("zone", "measure", "percent", "n", "approx_value")
    )


def popular_but_poorly_rated(star: Star, percent: int = 90) -> DataFrame:
    """Return poorly rated listings above an approximate vote percentile, with that threshold."""
    threshold, city_mean = (
        coalesce_for_sketches(star.facts)
        .agg(
            estimated_percentile("votes", percent / 100).alias("threshold"),
            *total_aggregates()
        )
        .select(
            "threshold", mean_rating(F.col("rating_tenths"), F.col("rated_listings"))
        )
        .first()
    )
    filtered = filter_by_votes_and_rating(star, threshold, city_mean)
    return filtered.select("id", "name", *LOCATION.texts, "votes", "rating").withColumn(
        "vote_threshold", F.lit(threshold).cast("int")
    )


def restaurants_by_area(star: Star) -> DataFrame:
    """Estimate distinct restaurant name counts per neighbourhood, per zone and citywide.

    Sketches are built once per neighbourhood, then merged for the zone and city levels.
    """
    labelled = star.label(
        star.facts.select(RESTAURANT.key, LOCATION.key), RESTAURANT, LOCATION
    )
    level = (
        F.when(F.grouping("zone") == 1, "city")
        .when(F.grouping("neighbourhood") == 1, "zone")
        .otherwise("neighbourhood")
    )
    return (
        labelled.groupBy("zone", "neighbourhood")
        .agg(
            F.count("*").alias("listings"),
            distinct_sketch(F.col("name")).alias("names"),
        )
        .rollup("zone", "neighbourhood")
        .agg(
            level.alias("level"),
            F.sum("listings").alias("listings"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("approx_restaurants"),
        )
        .select("level", "zone", "neighbourhood", "listings", "approx_restaurants")
    )
