"""Analyses of each listing's full cuisine list. The warehouse only stores the primary cuisine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.functions.parsing import cuisine_set, is_valid_rating, primary_cuisine
from dinescope.listings.cleaning import deduplicate_listings
from dinescope.operators.joins import lookup_join
from dinescope.sources.scratch import materialize


def cuisine_popularity(raw: DataFrame) -> DataFrame:
    """Compute total, primary and rated listing counts, votes and average rating per cuisine."""
    is_rated = is_valid_rating(F.col("rate"))
    cuisine_list_stats = (
        deduplicate_listings(raw, ["cuisines", "rate", "votes"])
        .groupBy("cuisines")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_rated).alias("rated_listings"),
            F.sum(F.when(is_rated, F.col("votes"))).alias("total_votes"),
            F.sum(F.when(is_rated, F.col("rate"))).alias("rate_sum"),
        )
    )
    return (
        cuisine_list_stats.withColumn("first", primary_cuisine("cuisines"))
        .withColumn("cuisine", F.explode(cuisine_set("cuisines")))
        .groupBy("cuisine")
        .agg(
            F.sum("listings").alias("listings"),
            F.expr("sum(IF(cuisine = first, listings, 0))").alias("primary_listings"),
            F.sum("rated_listings").alias("rated_listings"),
            F.sum("total_votes").alias("total_votes"),
            F.try_divide(F.sum("rate_sum"), F.sum("rated_listings")).alias(
                "avg_rating"
            ),
        )
    )


def cuisine_pairs(raw: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift of each cuisine pair.

    Pairs are generated only within a cuisine list, once per distinct list rather than per listing.
    """
    listing_count = F.sum("listings").alias("listings")
    cuisine_sets = materialize(
        deduplicate_listings(raw, ["cuisines"])
        .groupBy("cuisines")
        .agg(F.count("*").alias("listings"))
        .select(cuisine_set("cuisines").alias("menu"), "listings")
    )
    exploded = cuisine_sets.select(
        "*", F.posexplode("menu").alias("place", "cuisine_a")
    )
    cuisine_counts = exploded.groupBy("cuisine_a").agg(listing_count)
    pairs = (
        exploded.withColumn(
            "cuisine_b", F.expr("explode(slice(menu, place + 2, size(menu)))")
        )
        .groupBy("cuisine_a", "cuisine_b")
        .agg(listing_count)
    )
    for side in "ab":
        join_key = f"cuisine_{side}"
        pairs = lookup_join(
            pairs, cuisine_counts.toDF(join_key, f"listings_{side}"), join_key
        )

    total_with_cuisine = (
        cuisine_sets.filter(F.size("menu") > 0).agg(listing_count).scalar()
    )
    lift = (
        F.col("listings")
        / F.col("listings_a")
        * total_with_cuisine
        / F.col("listings_b")
    )
    return pairs.select(
        "cuisine_a",
        "cuisine_b",
        "listings",
        "listings_a",
        "listings_b",
        lift.alias("lift"),
    )
