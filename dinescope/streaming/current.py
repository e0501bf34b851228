"""Streaming job that maintains the latest state of each listing."""

from pyspark.sql import DataFrame, SparkSession

from dinescope.listings.changes import STATE_COLUMNS, clean_updates, get_latest_updates
from dinescope.schema import UPDATES
from dinescope.sources.scrape import read_zones
from dinescope.sources.scratch import new_scratch_path
from dinescope.streaming.feeds import upsert_streaming_aggregate, read_feed


def stream_current_listings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `current_listings` with the latest observation of each active listing.

    Tombstones are kept in streaming state, so a stale update cannot restore a deleted listing.
    """
    output = output or new_scratch_path(spark, "current-listings")
    updates_df = clean_updates(
        read_feed(spark, source, UPDATES), read_zones(spark, zones or source)
    )
    columns = ["listing_id", "update_id", "scraped_at", *STATE_COLUMNS, "removed"]
    latest_df = get_latest_updates(updates_df.select(columns)).select(columns)
    return upsert_streaming_aggregate(
        latest_df, output, "current_listings", ["listing_id"], every
    )
