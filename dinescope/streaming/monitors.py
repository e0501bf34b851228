"""Streaming metrics for the change feed. Late data updates the corresponding aggregate row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.functions.parsing import is_valid_rating
from dinescope.functions.times import utc_day
from dinescope.listings.changes import is_late, is_removal
from dinescope.listings.cleaning import parse_listings, with_zone
from dinescope.operators.joins import lookup_join
from dinescope.schema import UPDATES
from dinescope.sources.scrape import read_zones
from dinescope.sources.scratch import new_scratch_path
from dinescope.streaming.feeds import (
    deduplicate_stream,
    upsert_streaming_aggregate,
    read_feed,
)


def stream_zone_daily_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `zone_daily_stats` with observation counts and mean rating per zone and UTC day."""
    output = output or new_scratch_path(spark, "zone-daily-stats")
    updates_df = (
        read_feed(spark, source, UPDATES)
        .filter(~is_removal())
        .dropna(subset="scraped_at")
    )
    observations_df = with_zone(
        parse_listings(updates_df), read_zones(spark, zones or source)
    ).select(
        "update_id",
        utc_day("scraped_at").alias("day"),
        "zone",
        is_late().alias("late"),
        "online_order",
        F.when(is_valid_rating(F.col("rate")), F.col("rate")).alias("rating"),
    )
    stats_df = (
        deduplicate_stream(observations_df, "update_id")
        .groupBy("day", "zone")
        .agg(
            F.count("*").alias("observations"),
            F.count_if("late").alias("late_observations"),
            F.count_if("online_order").alias("online_observations"),
            F.count("rating").alias("rated_observations"),
            F.avg("rating").alias("avg_rating"),
        )
    )
    return upsert_streaming_aggregate(
        stats_df, output, "zone_daily_stats", ["day", "zone"], every
    )


def stream_unmapped_locations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `unmapped_feed_locations` with the locations missing from the zone lookup.

    Each row has the location's observation count and its first and last received timestamps.
    """
    output = output or new_scratch_path(spark, "unmapped-locations")
    observations_df = (
        read_feed(spark, source, UPDATES)
        .filter(F.col("location").isNotNull() & ~is_removal())
        .select("update_id", "location", "received_at")
    )
    unmapped_df = lookup_join(
        observations_df, read_zones(spark, zones or source), "location", "left_anti"
    )
    stats_df = (
        deduplicate_stream(unmapped_df, "update_id")
        .groupBy("location")
        .agg(
            F.count("*").alias("observations"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return upsert_streaming_aggregate(
        stats_df, output, "unmapped_feed_locations", ["location"], every
    )
