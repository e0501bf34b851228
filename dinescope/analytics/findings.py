"""Analyses of how votes relate to ratings, and how online ordering relates to both."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.analytics.totals import (
    avg_rating,
    mean_rating,
    online_offline_aggregates,
    totals,
)
from dinescope.operators.percentiles import (
    exceeds_percentile,
    percentile,
    with_cumulative_counts,
)
from dinescope.schema import BOOLEAN, LOCATION, MEASURES, RESTAURANT_TYPE
from dinescope.sources.scratch import checkpoint
from dinescope.sources.tables import create_local_dataframe
from dinescope.warehouse.star import Star


def most_voted_vs_city(star: Star, percent: int = 90) -> DataFrame:
    """Return one row comparing the mean rating above a vote percentile with the citywide mean."""
    totals_by_votes = _rating_totals_by_votes(star)
    is_top = exceeds_percentile(percent)
    top_sum = F.sum(F.when(is_top, F.col("rating_tenths")))
    top_count = F.zeroifnull(F.sum(F.when(is_top, F.col("rated_listings"))))
    city_count = F.zeroifnull(F.sum("rated_listings"))
    city_metrics = totals_by_votes.agg(
        F.struct(
            city_count.alias("city_listings"),
            mean_rating(F.sum("rating_tenths"), city_count).alias("city_avg_rating"),
        )
    )
    top_metrics = with_cumulative_counts(
        totals_by_votes.dropna(subset="votes"), "votes"
    ).agg(
        percentile("votes", percent).alias("vote_threshold"),
        top_count.alias("top_listings"),
        mean_rating(top_sum, top_count).alias("top_avg_rating"),
    )
    return (
        top_metrics.withColumn("city", city_metrics.scalar())
        .select(*top_metrics.columns, "city.*")
        .withColumn("rating_gap", F.col("top_avg_rating") - F.col("city_avg_rating"))
    )


def vote_band_ratings(star: Star) -> DataFrame:
    """Compute the mean rating per vote decile. Ties share a decile, so sizes may be uneven."""
    cumulative = with_cumulative_counts(
        _rating_totals_by_votes(star).dropna(subset="votes"), "votes"
    )
    deciles_exceeded = sum(
        exceeds_percentile(pct).cast("int") for pct in range(10, 100, 10)
    )
    return (
        cumulative.groupBy((deciles_exceeded + 1).alias("band"))
        .agg(
            F.sum("listings").alias("listings"),
            F.min("votes").alias("min_votes"),
            F.max("votes").alias("max_votes"),
            F.sum("rated_listings").alias("rated_listings"),
            F.sum("rating_tenths").alias("rating_tenths"),
        )
        .select(
            "band", "listings", "min_votes", "max_votes", "rated_listings", avg_rating()
        )
    )


def _rating_totals_by_votes(star: Star) -> DataFrame:
    """Aggregate rating totals by vote count, checkpointed so the fact table is scanned once."""
    totals_by_votes = totals(star.facts, "votes")
    return checkpoint(
        totals_by_votes.select("votes", "listings", "rated_listings", "rating_tenths")
    )


def measure_correlations(star: Star) -> DataFrame:
    """Compute pairwise Pearson correlations over rated listings where both measures are present."""
    numeric_cols = {
        field.name: (
            F.coalesce(field.name, F.lit(False))
            if field.type == BOOLEAN
            else F.col(field.name)
        ).cast("double")
        for field in MEASURES
    }
    pairs = list(combinations(numeric_cols, 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    # Rounding error can give a constant column non-zero variance, so compare min and max instead.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations = (
        star.rated_facts.withColumns(numeric_cols)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("listings"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )
    pair_names = create_local_dataframe(
        correlations.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, measure_a string, measure_b string",
    )
    return (
        pair_names.join(correlations, "pair", "left")
        .drop("pair")
        .fillna({"listings": 0})
    )


def online_uplift_like_for_like(star: Star) -> DataFrame:
    """Compare listings that offer online ordering with their offline peers, per zone.

    Peer groups share a neighbourhood and restaurant type, which controls for the mix of locations
    and types. Each peer group is weighted by its number of online listings.
    """
    facts = star.rated_facts.filter(F.col("votes").isNotNull())
    key_totals = totals(facts, LOCATION.key, RESTAURANT_TYPE.key, "online_order_flag")

    def weighted_mean_diff(measure: str) -> Column:
        diff = F.col(f"online.avg_{measure}") - F.col(f"offline.avg_{measure}")
        weight = F.col("online.listings")
        return (F.sum(diff * weight) / F.sum(weight)).alias(f"{measure}_diff")

    return (
        star.label_totals(key_totals, LOCATION, RESTAURANT_TYPE)
        .groupBy(*LOCATION.texts, "type_name")
        .agg(*online_offline_aggregates())
        .filter("online.listings > 0 AND offline.listings > 0")
        .groupBy("zone")
        .agg(
            F.count("*").alias("peer_groups"),
            F.sum("online.listings").alias("online_listings"),
            F.sum("offline.listings").alias("offline_listings"),
            weighted_mean_diff("rating"),
            weighted_mean_diff("votes"),
        )
    )
