"""The seven standard reports. In column names, "restaurant" means a listing, not a unique name."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.analytics.findings import most_voted_vs_city
from dinescope.analytics.totals import (
    avg_cost,
    avg_rating,
    avg_votes,
    mean_rating,
    rollup_aggregates,
    totals,
    totals_by_dimension,
)
from dinescope.functions.numbers import to_exact_decimal, rounded_ratio
from dinescope.operators.ordering import with_ntile, with_ranks
from dinescope.schema import CUISINE, LOCATION, RESTAURANT, RESTAURANT_TYPE
from dinescope.warehouse.star import Star

# Display labels used in report output.
ONLINE_LABEL = "Online Available"
OFFLINE_LABEL = "No Online Order"
POOR_VALUE_SIGNAL = "High Cost, Low Quality \N{WARNING SIGN}\N{VARIATION SELECTOR-16}"
GOOD_VALUE_SIGNAL = "Low Cost, High Quality \N{WHITE HEAVY CHECK MARK}"
BALANCED_SIGNAL = "Balanced"


def top_neighbourhoods(
    star: Star, min_listings: int = 10, limit: int = 10
) -> DataFrame:
    """Return the best-rated neighbourhoods with at least `min_listings` rated listings."""
    neighbourhoods = totals_by_dimension(star, star.rated_facts, LOCATION)
    return rank_by_avg_rating(neighbourhoods, min_listings, limit)


def rank_by_avg_rating(
    neighbourhoods: DataFrame, min_listings: int = 10, limit: int = 10
) -> DataFrame:
    """Rank totals of rated listings by rounded mean rating, breaking ties alphabetically."""
    return (
        neighbourhoods.filter(F.col("rated_listings") >= min_listings)
        .select(
            *LOCATION.texts,
            avg_rating(),
            F.col("rated_listings").alias("total_restaurants"),
            "total_votes",
        )
        .orderBy(F.desc("avg_rating"), *LOCATION.texts)
        .limit(limit)
    )


def cuisine_popularity_vs_quality(star: Star) -> DataFrame:
    """Rank each cuisine by total votes and by unrounded mean rating."""
    cuisines = totals_by_dimension(star, star.rated_facts, CUISINE).select(
        "cuisine_name",
        F.col("listings").alias("restaurant_count"),
        "total_votes",
        avg_rating(),
        mean_rating(F.col("rating_tenths"), F.col("rated_listings")).alias("quality"),
    )
    ranks = {"popularity_rank": "total_votes", "quality_rank": "quality"}
    ranked = with_ranks(cuisines, "cuisine_name", ranks, bounded_by=star[CUISINE])
    return ranked.drop("quality").orderBy("popularity_rank", "cuisine_name")


def online_order_impact(star: Star) -> DataFrame:
    """Compare rated listings with and without online ordering; null flags get a separate row."""
    order_type = F.when(F.col("online_order_flag"), ONLINE_LABEL).otherwise(
        OFFLINE_LABEL
    )
    return totals(star.rated_facts, "online_order_flag").select(
        order_type.alias("order_type"),
        F.col("listings").alias("total_restaurants"),
        avg_rating(),
        avg_votes(),
        avg_cost("avg_cost_inr"),
    )


def cost_quartiles_by_zone(star: Star) -> DataFrame:
    """Assign each priced listing a cost quartile within its zone, breaking ties by name."""
    priced_facts = star.facts.filter(F.col("avg_cost_for_two").isNotNull()).select(
        "id", RESTAURANT.key, LOCATION.key, "avg_cost_for_two"
    )
    listings = star.label(priced_facts, RESTAURANT, LOCATION).select(
        "zone", "name", "avg_cost_for_two", "id"
    )
    order_by = ["avg_cost_for_two", "name", "id"]
    return with_ntile(listings, ["zone"], order_by, 4, "cost_quartile").drop("id")


def popular_but_poorly_rated(star: Star, percent: int = 90) -> DataFrame:
    """Return listings above a vote percentile and below the mean rating, by votes descending."""
    thresholds = (
        most_voted_vs_city(star, percent)
        .select("vote_threshold", "city_avg_rating")
        .first()
    )
    return (
        filter_by_votes_and_rating(star, *thresholds)
        .orderBy(F.desc("votes"), "id")
        .select("name", *LOCATION.texts, "votes", "rating", "avg_cost_for_two")
    )


def filter_by_votes_and_rating(
    star: Star, votes_above: float | None, rating_below: float | None
) -> DataFrame:
    """Return facts above a vote threshold and below a rating threshold, with name and location."""
    # Votes are integers, so flooring the threshold is equivalent and enables Parquet file skipping.
    vote_threshold = None if votes_above is None else math.floor(votes_above)
    rating = F.col("rating").cast("double")
    filtered = star.facts.filter(
        (F.col("votes") > vote_threshold) & (rating < rating_below)
    ).select(
        "id",
        RESTAURANT.key,
        LOCATION.key,
        "votes",
        rating.alias("rating"),
        "avg_cost_for_two",
    )
    return star.label(filtered, RESTAURANT, LOCATION)


def restaurant_type_performance(star: Star) -> DataFrame:
    """Return metrics per restaurant type, ranked by rounded mean rating and by volume."""
    type_metrics = totals_by_dimension(star, star.rated_facts, RESTAURANT_TYPE).select(
        "type_name",
        F.col("listings").alias("restaurant_count"),
        avg_rating(),
        avg_votes(),
        avg_cost(),
        F.col("online_listings").alias("online_order_count"),
        rounded_ratio(F.col("online_listings") * 100, "listings", 1).alias(
            "online_order_pct"
        ),
    )
    ranks = {"rating_rank": "avg_rating", "volume_rank": "restaurant_count"}
    ranked = with_ranks(
        type_metrics, "type_name", ranks, bounded_by=star[RESTAURANT_TYPE]
    )
    return ranked.orderBy("rating_rank", "type_name")


def zone_market_gap(star: Star) -> DataFrame:
    """Compare zone rating and cost with city means, which include listings with no location."""
    facts = star.rated_facts.filter(F.col("avg_cost_for_two").isNotNull())
    location_totals = totals(facts, LOCATION.key)
    totals_struct = F.struct("listings", "rating_tenths", "cost_sum")
    city_totals = location_totals.agg(*rollup_aggregates()).select(totals_struct)
    zone_totals = (
        star.label_totals(location_totals, LOCATION, how="left")
        .groupBy("zone")
        .agg(*rollup_aggregates(), F.count("neighbourhood").alias("locations"))
        # Drop facts with no location after aggregating, so zone and city totals share one scan.
        .filter("locations > 0")
        .withColumn("city", city_totals.scalar())
    )
    city_size = F.col("city.listings")

    def scaled_mean_diff(total_col: str) -> Column:
        """Return the zone mean minus the city mean, multiplied by both listing counts."""
        return to_exact_decimal(total_col) * city_size - to_exact_decimal(
            f"city.{total_col}"
        ) * F.col("listings")

    rating_diff = scaled_mean_diff("rating_tenths")
    cost_diff = scaled_mean_diff("cost_sum")
    signal = (
        F.when((cost_diff > 0) & (rating_diff < 0), POOR_VALUE_SIGNAL)
        .when((cost_diff < 0) & (rating_diff > 0), GOOD_VALUE_SIGNAL)
        .otherwise(BALANCED_SIGNAL)
    )
    return zone_totals.select(
        "zone",
        rounded_ratio("rating_tenths", F.col("listings") * 10, 2).alias(
            "zone_avg_rating"
        ),
        rounded_ratio("cost_sum", "listings", 0).alias("zone_avg_cost"),
        rounded_ratio("city.rating_tenths", city_size * 10, 2).alias("city_avg_rating"),
        rounded_ratio(
            rating_diff, to_exact_decimal("listings") * city_size * 10, 2
        ).alias("rating_gap"),
        F.col("listings").alias("restaurant_count"),
        signal.alias("market_signal"),
    ).orderBy(F.desc("zone_avg_cost"), "zone")


STANDARD_REPORTS = {
    "top_neighbourhoods": top_neighbourhoods,
    "cuisine_popularity_vs_quality": cuisine_popularity_vs_quality,
    "online_order_impact": online_order_impact,
    "cost_quartiles_by_zone": cost_quartiles_by_zone,
    "popular_but_poorly_rated": popular_but_poorly_rated,
    "restaurant_type_performance": restaurant_type_performance,
    "zone_market_gap": zone_market_gap,
}
