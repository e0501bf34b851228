"""Change feed processing. Each update is a full snapshot of one listing's state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.functions.times import is_over_a_day_apart
from dinescope.listings.cleaning import enrich_listings, parse_listings

# The listing attributes in a cleaned update.
STATE_COLUMNS = (
    "name",
    "online_order",
    "book_table",
    "rate",
    "votes",
    "location",
    "zone",
    "rest_type",
    "primary_cuisine",
    "approx_cost_for_two",
)


def is_removal() -> Column:
    """Return true if the update marks its listing as removed. A null flag is treated as false."""
    return F.coalesce("removed", F.lit(False))


def is_late() -> Column:
    """Return true if the update was received more than 24 hours after it was scraped."""
    return is_over_a_day_apart("scraped_at", "received_at")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with a non-null `listing_id` and `scraped_at`."""
    return updates.filter("listing_id IS NOT NULL AND scraped_at IS NOT NULL")


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return updates missing `listing_id` or `scraped_at`, with the rejection `reason`."""
    reason = F.when(F.col("listing_id").isNull(), "listing_missing").otherwise(
        "time_missing"
    )
    return updates.filter("listing_id IS NULL OR scraped_at IS NULL").withColumn(
        "reason", reason
    )


def clean_updates(updates: DataFrame, zones: DataFrame) -> DataFrame:
    """Parse and enrich updates like scraped listings, without deduplicating them."""
    return enrich_listings(parse_listings(updates), zones).withColumn(
        "removed", is_removal()
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each listing's latest update by event time, breaking ties by highest `update_id`.

    Using an aggregation reduces hot keys before the shuffle and also supports streaming.
    """
    order_cols = ["scraped_at", "update_id"]
    value_cols = [
        name for name in updates.columns if name not in ("listing_id", *order_cols)
    ]
    latest = F.max(F.struct(*order_cols, *value_cols)).alias("latest")
    by_listing = filter_valid_updates(updates).groupBy("listing_id")
    return by_listing.agg(latest).select("listing_id", "latest.*")


def to_merge_target_schema(cleaned: DataFrame) -> DataFrame:
    """Project cleaned listings to the merge target schema, as rows with no updates applied."""
    return cleaned.selectExpr(
        "listing_id",
        *STATE_COLUMNS,
        "CAST(NULL AS timestamp) AS scraped_at",
        "CAST(NULL AS bigint) AS update_id",
        "'kept' AS action",
    )


def get_pending_changes(
    target: DataFrame, updates: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the latest updates newer than the target's rows and tombstones, with their `action`.

    Previously merged updates are filtered out, which makes the merge idempotent.
    """
    version = F.struct("scraped_at", "update_id")
    target_versions = target.groupBy("listing_id").agg(
        F.max(version).alias("known"), F.bool_or(~F.col("removed")).alias("present")
    )
    action = F.when(F.col("present"), "updated").otherwise("inserted")
    return (
        clean_updates(get_latest_updates(updates), zones)
        .join(target_versions, "listing_id", "left")
        .filter(F.col("known").isNull() | (version > F.col("known")))
        .withColumn("action", action)
        .select(target.columns)
    )
