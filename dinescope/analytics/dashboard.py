"""Datasets for the dashboard's five charts and three filters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.analytics.totals import (
    avg_cost,
    avg_rating,
    online_offline_aggregates,
    rollup_aggregates,
    totals,
    totals_by_dimension,
)
from dinescope.operators.joins import lookup_join
from dinescope.operators.percentiles import build_histogram, compute_percentiles
from dinescope.schema import CUISINE, FACT, LOCATION, RESTAURANT, RESTAURANT_TYPE
from dinescope.warehouse.star import Star

# Maximum length of a box plot whisker, as a multiple of the interquartile range.
WHISKER_IQR_MULTIPLIER = 1.5

_FILTER_ROLLUP_FLAGS = {
    "zone": "all_zones",
    "type_name": "all_types",
    "online_order_flag": "all_online",
}


@dataclass(frozen=True)
class Filters:
    """Dashboard filter selections. A filter set to None is not applied."""

    zones: Sequence[str] | None = None
    types: Sequence[str] | None = None
    online: bool | None = None

    def apply(self, star: Star) -> Star:
        """Return the star schema with its fact table filtered, for use in any chart or report."""
        facts = star.facts
        if self.online is not None:
            facts = facts.filter(F.col("online_order_flag") == self.online)
        selections = (
            (LOCATION, "zone", self.zones),
            (RESTAURANT_TYPE, "type_name", self.types),
        )
        for dimension, column, values in selections:
            if values is not None:
                keys = (
                    star[dimension]
                    .filter(F.col(column).isin(list(values)))
                    .select(dimension.key)
                )
                facts = lookup_join(facts, keys, dimension.key, "left_semi", star.facts)
        return Star(lambda table: facts if table == FACT else star[table])


def rating_by_neighbourhood(star: Star) -> DataFrame:
    """Return bar chart data: mean rating per neighbourhood, plus a row for missing locations."""
    neighbourhoods = totals_by_dimension(star, star.facts, LOCATION, how="left")
    return neighbourhoods.select(
        *LOCATION.texts, "listings", "rated_listings", avg_rating()
    )


def cuisine_scatter(star: Star) -> DataFrame:
    """Return scatter plot data: votes and mean rating per cuisine, citywide and by zone."""
    key_totals = totals(star.rated_facts, CUISINE.key, LOCATION.key)
    labelled = star.label_totals(
        star.label_totals(key_totals, CUISINE), LOCATION, how="left"
    )
    scope = F.when(F.grouping("zone") == 1, "city").otherwise("zone")
    return (
        labelled.groupingSets(
            [["cuisine_name"], ["zone", "cuisine_name"]], "zone", "cuisine_name"
        )
        .agg(scope.alias("scope"), *rollup_aggregates())
        .filter("scope = 'city' OR zone IS NOT NULL")
        .select(
            "scope", "zone", "cuisine_name", "listings", "total_votes", avg_rating()
        )
    )


def online_order_kpis(star: Star) -> DataFrame:
    """Return vote and rating KPIs for rated listings with and without online ordering."""
    segment_metrics = totals(star.rated_facts, "online_order_flag").agg(
        *online_offline_aggregates()
    )
    return segment_metrics.selectExpr(
        *(
            f"{segment}.{metric} AS {segment}_{metric}"
            for metric in ("listings", "avg_votes", "avg_rating")
            for segment in ("online", "offline")
        ),
        "100 * (try_divide(online.avg_votes, offline.avg_votes) - 1) AS vote_uplift_pct",
        "online.avg_rating - offline.avg_rating AS rating_diff",
    )


def cost_box_stats(star: Star) -> DataFrame:
    """Return box plot data: cost quartiles, whiskers and outliers per zone (null if unknown)."""
    costs = star.facts.select(LOCATION.key, F.col("avg_cost_for_two").alias("cost"))
    histogram = build_histogram(
        star.label(costs, LOCATION, how="left"), "cost", ["zone"]
    )
    quartiles = compute_percentiles(
        histogram, "cost", {"q1": 25, "median": 50, "q3": 75}, ["zone"]
    )

    cost = F.col("cost")
    max_whisker = (F.col("q3") - F.col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = cost.between(F.col("q1") - max_whisker, F.col("q3") + max_whisker)
    return (
        histogram.join(
            quartiles.withColumnRenamed("zone", "box"), F.expr("zone <=> box")
        )
        .groupBy("zone")
        .agg(
            F.sum("listings").alias("listings"),
            F.min(cost).alias("min_cost"),
            *(F.max(quartile).alias(quartile) for quartile in ("q1", "median", "q3")),
            F.max(cost).alias("max_cost"),
            F.min(F.when(is_inlier, cost)).alias("whisker_low"),
            F.max(F.when(is_inlier, cost)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("listings"))).alias("outliers"),
        )
    )


def type_volume_share(star: Star) -> DataFrame:
    """Return donut chart data: listing share per restaurant type, plus a row for missing types."""
    type_totals = totals_by_dimension(star, star.facts, RESTAURANT_TYPE, how="left")
    total_listings = (
        totals(star.facts, RESTAURANT_TYPE.key).agg(F.sum("listings")).scalar()
    )
    share = F.col("listings") * 100 / total_listings
    return type_totals.select("type_name", "listings", share.alias("share_pct"))


def filter_totals(star: Star) -> DataFrame:
    """Compute dashboard metrics for every combination of filter values, including "all"."""
    filter_dimensions = [LOCATION, RESTAURANT_TYPE]
    key_totals = totals(
        star.facts, LOCATION.key, RESTAURANT_TYPE.key, "online_order_flag"
    )
    additive_totals = _expand_filter_combinations(
        star.label_totals(key_totals, *filter_dimensions, how="left")
    )

    # Distinct restaurant counts are not additive. Deduplicate each restaurant's few filter value
    # combinations and repartition by restaurant, so the 8x expansion deduplicates without a shuffle.
    restaurants = _expand_filter_combinations(
        star.label(star.facts, *filter_dimensions, how="left")
        .select(RESTAURANT.key, *_FILTER_ROLLUP_FLAGS)
        .distinct()
        .repartition(RESTAURANT.key)
    ).distinct()

    group_cols = [*_FILTER_ROLLUP_FLAGS.values(), *_FILTER_ROLLUP_FLAGS]
    return (
        additive_totals.unionByName(restaurants, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*rollup_aggregates(), F.count(RESTAURANT.key).alias("restaurants"))
        .select(
            *group_cols,
            "listings",
            "rated_listings",
            "restaurants",
            "total_votes",
            avg_rating(),
            avg_cost(),
        )
    )


def _expand_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into eight, with each filter set to either the row's value or "all"."""
    for filter_col, rollup_flag in _FILTER_ROLLUP_FLAGS.items():
        df = df.withColumn(rollup_flag, F.expr("explode(array(false, true))"))
        df = df.withColumn(filter_col, F.when(~F.col(rollup_flag), F.col(filter_col)))
    return df
