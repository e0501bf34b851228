"""Additive aggregates of the fact table, and the means derived from them.

Reports aggregate facts by key before joining dimension attributes. Spark partially aggregates in
each task before the shuffle, so even a heavily skewed key is a single row by the time of the join.
Unused aggregates are pruned from a report's query plan, and their columns from the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.functions.numbers import rounded_ratio
from dinescope.schema import Dimension
from dinescope.warehouse.star import Star

# decimal(8, 1) is the widest decimal that Spark still sums as a plain 64-bit integer.
RATING_TENTHS = "CAST(sum(CAST(rating AS decimal(8, 1))) * 10 AS bigint)"

_TOTAL_EXPRESSIONS = {
    "listings": "count(*)",
    "rated_listings": "count(rating)",
    "rating_tenths": RATING_TENTHS,
    "voted_listings": "count(votes)",
    "total_votes": "sum(votes)",
    "priced_listings": "count(avg_cost_for_two)",
    "cost_sum": "sum(avg_cost_for_two)",
    "online_listings": "count_if(online_order_flag)",
    "bookable_listings": "count_if(book_table_flag)",
}


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals from fact rows."""
    return [F.expr(f"{sql} AS {name}") for name, sql in _TOTAL_EXPRESSIONS.items()]


def totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate facts into totals, grouped by the given keys."""
    return facts.groupBy(*keys).agg(*total_aggregates())


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in _TOTAL_EXPRESSIONS]


def totals_by_dimension(
    star: Star, facts: DataFrame, dimension: Dimension, how: str = "inner"
) -> DataFrame:
    """Aggregate facts by a dimension's attributes, merging keys with identical attributes."""
    labelled = star.label_totals(totals(facts, dimension.key), dimension, how=how)
    return labelled.groupBy(*dimension.texts).agg(*rollup_aggregates())


def mean_rating(rating_tenths: Column, rated_listings: Column) -> Column:
    """Return the unrounded mean, using a single division of integers so equal means compare equal."""
    return F.try_divide(rating_tenths, rated_listings * 10)


def online_offline_aggregates() -> list[Column]:
    """Aggregate totals into online and offline structs of `listings`, `avg_votes` and `avg_rating`.

    A null flag counts as offline. Means are unrounded, and null when there are no values.
    """

    def segment_metrics(in_segment: Column) -> Column:
        def segment_sum(name: str) -> Column:
            return F.sum(F.when(in_segment, F.col(name)))

        return F.struct(
            F.zeroifnull(segment_sum("listings")).alias("listings"),
            F.try_divide(
                segment_sum("total_votes"), segment_sum("voted_listings")
            ).alias("avg_votes"),
            mean_rating(
                segment_sum("rating_tenths"), segment_sum("rated_listings")
            ).alias("avg_rating"),
        )

    is_online = F.coalesce("online_order_flag", F.lit(False))
    return [
        segment_metrics(is_online).alias("online"),
        segment_metrics(~is_online).alias("offline"),
    ]


def avg_rating(name: str = "avg_rating") -> Column:
    """Compute the mean rating from totals, rounded to 2 decimal places."""
    return rounded_ratio("rating_tenths", F.col("rated_listings") * 10, 2).alias(name)


def avg_votes(name: str = "avg_votes") -> Column:
    """Compute the mean of non-null votes from totals, rounded to the nearest integer."""
    return rounded_ratio("total_votes", "voted_listings", 0).alias(name)


def avg_cost(name: str = "avg_cost") -> Column:
    """Compute the mean of non-null costs from totals, rounded to the nearest integer."""
    return rounded_ratio("cost_sum", "priced_listings", 0).alias(name)
