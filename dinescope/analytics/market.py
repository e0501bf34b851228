"""Analyses of market leaders and supply gaps for prospective restaurant owners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.analytics.totals import (
    avg_cost,
    avg_rating,
    rollup_aggregates,
    total_aggregates,
    totals,
    totals_by_dimension,
)
from dinescope.functions.numbers import to_exact_decimal, integer_divide
from dinescope.operators.joins import fits_broadcast, lookup_join
from dinescope.operators.ordering import top_n_per_group
from dinescope.schema import CUISINE, LOCATION, RESTAURANT, RESTAURANT_TYPE
from dinescope.sources.scratch import materialize
from dinescope.warehouse.star import Star


def zone_leaders(star: Star, min_rated: int = 10) -> DataFrame:
    """Return each zone's listing count, mean rating, and densest and best-rated neighbourhoods."""

    def top_neighbourhood_by(score: Column) -> Column:
        """Return the highest score and its neighbourhood, breaking ties alphabetically."""
        candidate = F.struct(
            (-score).alias("order"), "neighbourhood", score.alias("score")
        )
        return F.min(F.when(score.isNotNull(), candidate))

    trusted_rating = F.when(F.col("rated_listings") >= min_rated, avg_rating())
    return (
        totals_by_dimension(star, star.facts, LOCATION)
        .withColumn("trusted_rating", trusted_rating)
        .groupBy("zone")
        .agg(
            *rollup_aggregates(),
            top_neighbourhood_by(F.col("listings")).alias("densest"),
            top_neighbourhood_by(F.col("trusted_rating")).alias("best"),
        )
        .select(
            "zone",
            "listings",
            avg_rating(),
            F.col("densest.neighbourhood").alias("densest_neighbourhood"),
            F.col("densest.score").alias("densest_listings"),
            F.col("best.neighbourhood").alias("best_neighbourhood"),
            F.col("best.score").alias("best_avg_rating"),
        )
    )


def top_listings_per_neighbourhood(star: Star, limit: int = 5) -> DataFrame:
    """Return the best-rated named listings per neighbourhood, breaking ties by most votes."""
    rating = F.col("rating").cast("double").alias("rating")
    facts = star.rated_facts.select("id", RESTAURANT.key, LOCATION.key, rating, "votes")
    candidates = star.label(facts, LOCATION)

    def select_top_n(listings: DataFrame, n: int) -> DataFrame:
        order_by = [F.desc("rating"), F.desc_nulls_last("votes"), "id"]
        return top_n_per_group(listings, LOCATION.texts, order_by, n)

    if not fits_broadcast(star[RESTAURANT]):
        # Joining the restaurant dimension would shuffle every fact, so prefilter on a rating cutoff
        # taken from a shortlist. Neighbourhoods with too few shortlist matches are not filtered.
        shortlist = select_top_n(candidates, 4 * limit).join(
            star[RESTAURANT], RESTAURANT.key, "left_semi"
        )
        cutoff_rows = select_top_n(shortlist, limit).filter(F.col("position") == limit)
        cutoffs = materialize(
            cutoff_rows.select(*LOCATION.texts, F.col("rating").alias("bar"))
        )
        candidates = lookup_join(candidates, cutoffs, LOCATION.texts, "left")
        candidates = candidates.filter("bar IS NULL OR rating >= bar")

    top_listings = select_top_n(star.label(candidates, RESTAURANT), limit)
    return top_listings.select(
        *LOCATION.texts, "position", "id", "name", "rating", "votes"
    )


def chain_performance(star: Star) -> DataFrame:
    """Summarize coverage and rating range for restaurant names found in multiple neighbourhoods."""
    branches = star.facts.groupBy(RESTAURANT.key, LOCATION.key).agg(
        *total_aggregates(),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    return (
        star.label_totals(branches, RESTAURANT, LOCATION)
        .groupBy("name")
        .agg(
            *rollup_aggregates(),
            F.count_distinct("neighbourhood").alias("neighbourhoods"),
            F.count_distinct("zone").alias("zones"),
            F.min("lowest").cast("double").alias("min_rating"),
            F.max("highest").cast("double").alias("max_rating"),
        )
        .filter("neighbourhoods >= 2")
        .select(
            "name",
            "listings",
            "neighbourhoods",
            "zones",
            "total_votes",
            "rated_listings",
            "min_rating",
            "max_rating",
            avg_rating(),
        )
    )


def neighbourhood_cuisine_gaps(star: Star) -> DataFrame:
    """Find cuisines where a neighbourhood is at least one listing short of the citywide mix.

    A gap requires an expected count of at least 1, so cuisines are bucketed by the bit length of
    their listing count and each neighbourhood is joined only to large enough buckets. Every
    candidate then has an expected count of about 0.5 or more, which keeps the number of candidates
    proportional to the number of facts.
    """
    key_totals = totals(star.facts, LOCATION.key, CUISINE.key)
    group_cols = [*LOCATION.texts, "cuisine_name"]
    listings = F.sum("listings")
    counts = materialize(
        star.label_totals(key_totals, LOCATION, CUISINE)
        .groupBy(*group_cols)
        .agg(listings.alias("listings"))
    )

    def size_bucket(size: Column) -> Column:
        return F.length(F.bin(size))

    city_size = F.col("city_size")
    area_size = F.col("area_size")
    cuisines = (
        counts.groupBy("cuisine_name")
        .agg(listings.alias("cuisine_size"))
        .withColumn("band", size_bucket(F.col("cuisine_size")))
    )
    areas = (
        counts.groupBy(*LOCATION.texts)
        .agg(listings.alias("area_size"))
        .withColumn("city_size", counts.agg(listings).scalar())
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    size_bucket(integer_divide(city_size, area_size)),
                    size_bucket(city_size),
                )
            ),
        )
    )
    scaled_expected = to_exact_decimal(area_size) * F.col("cuisine_size")
    expected = scaled_expected.cast("double") / city_size
    return (
        lookup_join(areas, cuisines, "band")
        .join(counts, group_cols, "left")
        .fillna({"listings": 0})
        .filter(
            scaled_expected >= to_exact_decimal(city_size) * (F.col("listings") + 1)
        )
        .select(
            *group_cols,
            "listings",
            expected.alias("expected_listings"),
            (expected - F.col("listings")).alias("shortfall"),
        )
    )


def neighbourhood_summary(star: Star) -> DataFrame:
    """Summarize listing counts, variety, votes, rating and cost per neighbourhood."""
    dimensions = {
        "restaurants": RESTAURANT,
        "cuisines": CUISINE,
        "types": RESTAURANT_TYPE,
    }
    return (
        star.label(star.facts, LOCATION)
        .groupBy(*LOCATION.texts)
        .agg(
            *total_aggregates(),
            *(
                F.count_distinct(dimension.key).alias(name)
                for name, dimension in dimensions.items()
            ),
        )
        .select(
            *LOCATION.texts,
            "listings",
            "rated_listings",
            *dimensions,
            "total_votes",
            avg_rating(),
            avg_cost(),
        )
    )


def neighbourhood_change(star: Star, incoming: DataFrame) -> DataFrame:
    """Compare the existing facts with an incoming load, by neighbourhood name."""

    def select_metrics(neighbourhood_totals: DataFrame, prefix: str) -> DataFrame:
        return neighbourhood_totals.select(
            "neighbourhood",
            F.col("listings").alias(f"{prefix}_listings"),
            avg_rating(f"{prefix}_avg_rating"),
            avg_cost(f"{prefix}_avg_cost"),
        )

    existing = star.label_totals(totals(star.facts, LOCATION.key), LOCATION)
    old = select_metrics(
        existing.groupBy("neighbourhood").agg(*rollup_aggregates()), "old"
    )
    new = select_metrics(totals(incoming, "neighbourhood"), "new")
    status = (
        F.when(F.col("old_listings").isNull(), "new")
        .when(F.col("new_listings").isNull(), "gone")
        .otherwise("both")
    )
    metric_cols = [
        f"{prefix}_{metric}"
        for metric in ("listings", "avg_rating", "avg_cost")
        for prefix in ("old", "new")
    ]
    return (
        old.join(new, "neighbourhood", "full")
        .select("neighbourhood", status.alias("status"), *metric_cols)
        .fillna({"old_listings": 0, "new_listings": 0})
    )
