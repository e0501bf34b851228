"""Listing history as SCD Type 2 versions with validity periods.

For non-skewed listings, all steps share one shuffle by listing id. That would put a hot key with a
third of all updates into a single task, so changes for hot keys are detected per day, and a second
window runs over the daily summaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinescope.functions.times import utc_day
from dinescope.listings.changes import is_removal, filter_valid_updates
from dinescope.listings.cleaning import parse_listings
from dinescope.operators.joins import split_off_hot_keys
from dinescope.sources.scratch import materialize

TRACKED_COLUMNS = ("location", "rate", "approx_cost_for_two", "online_order")

_LISTING_DAY_KEYS = ["listing_id", "day"]


def build_listing_versions(updates: DataFrame) -> DataFrame:
    """Return one row per run of a listing's observations with unchanged tracked columns."""
    non_skewed, skewed = split_off_hot_keys(
        parse_listings(filter_valid_updates(updates)), "listing_id"
    )
    return _build_versions_by_listing(non_skewed).unionByName(
        _build_versions_by_day(skewed)
    )


def _build_versions_by_listing(updates: DataFrame) -> DataFrame:
    """Build versions for listings whose updates fit in one task."""
    changes = _find_state_changes(
        _deduplicate_observations(updates.repartition("listing_id")), ["listing_id"]
    )
    listing_window = Window.partitionBy("listing_id").orderBy("at")
    end_position = F.coalesce(F.lead("place").over(listing_window), F.col("size") + 1)
    return changes.select(
        "listing_id",
        F.row_number().over(listing_window).alias("version"),
        F.col("at").alias("valid_from"),
        F.lead("at").over(listing_window).alias("valid_to"),
        "state.*",
        (end_position - F.col("place")).alias("observations"),
    )


def _build_versions_by_day(updates: DataFrame) -> DataFrame:
    """Build versions for hot keys, so that no task needs more than one day of their updates."""
    changes = materialize(_find_daily_state_changes(_deduplicate_observations(updates)))
    day_window = Window.partitionBy(*_LISTING_DAY_KEYS).orderBy("at")
    start = F.struct("at", F.expr("observed_before + place").alias("place"))
    end = F.coalesce(F.lead(start).over(day_window), "next_start")
    return (
        changes.join(_build_day_context(changes), _LISTING_DAY_KEYS)
        .filter("place > 1 OR opens_version")
        .select(
            "listing_id",
            (F.col("versions_before") + F.row_number().over(day_window))
            .cast("int")
            .alias("version"),
            F.col("at").alias("valid_from"),
            end["at"].alias("valid_to"),
            "state.*",
            (end["place"] - start["place"]).alias("observations"),
        )
    )


def _deduplicate_observations(updates: DataFrame) -> DataFrame:
    """Keep the state with the highest `update_id` for each listing and scrape timestamp."""
    tracked_cols = (
        F.when(~is_removal(), F.col(name)).alias(name) for name in TRACKED_COLUMNS
    )
    state = F.struct(is_removal().alias("removed"), *tracked_cols)
    grouped = updates.groupBy("listing_id", F.col("scraped_at").alias("at"))
    return grouped.agg(F.max_by(state, "update_id").alias("state"))


def _find_daily_state_changes(observations: DataFrame) -> DataFrame:
    return _find_state_changes(
        observations.withColumn("day", utc_day("at")), _LISTING_DAY_KEYS
    )


def _find_state_changes(
    observations: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Keep each partition's first observation and any whose state differs from the previous one."""
    window = Window.partitionBy(*partition_cols).orderBy("at")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        observations.select(
            "*",
            F.row_number().over(window).cast("bigint").alias("place"),
            F.count("*").over(unbounded_window).alias("size"),
            F.col("state").eqNullSafe(F.lag("state").over(window)).alias("unchanged"),
        )
        .filter("NOT unchanged")
        .drop("unchanged")
    )


def _build_day_context(changes: DataFrame) -> DataFrame:
    """Compute the offsets and boundaries needed to combine a listing's versions across days."""
    daily_summary = changes.groupBy(*_LISTING_DAY_KEYS).agg(
        F.max("size").alias("size"),
        F.count_if(F.col("place") > 1).alias("inner_changes"),
        F.min(F.struct("at", "place")).alias("opening"),
        F.min(F.when(F.col("place") > 1, F.struct("at", "place"))).alias(
            "first_change"
        ),
        F.min_by("state", "at").alias("first_state"),
        F.max_by("state", "at").alias("last_state"),
    )
    listing_window = Window.partitionBy("listing_id")
    running_window = listing_window.orderBy("day")
    later_days_window = listing_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    version_count = F.expr("inner_changes + CAST(opens_version AS int)")
    first_start = F.expr("IF(opens_version, opening, first_change)")
    first_start = first_start.withField(
        "place", first_start["place"] + F.col("observed_before")
    )
    end_sentinel = F.struct(
        F.lit(None).cast("timestamp").alias("at"),
        (F.sum("size").over(listing_window) + 1).alias("place"),
    )
    return daily_summary.select(
        "*",
        (
            ~F.col("first_state").eqNullSafe(F.lag("last_state").over(running_window))
        ).alias("opens_version"),
        (F.sum("size").over(running_window) - F.col("size")).alias("observed_before"),
    ).select(
        *_LISTING_DAY_KEYS,
        "opens_version",
        "observed_before",
        (F.sum(version_count).over(running_window) - version_count).alias(
            "versions_before"
        ),
        F.coalesce(
            F.last(first_start, True).over(later_days_window), end_sentinel
        ).alias("next_start"),
    )
