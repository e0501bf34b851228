"""Streaming jobs that clean incoming deliveries and updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.functions.text import fingerprint
from dinescope.listings import changes
from dinescope.listings.cleaning import UNUSED_COLUMNS, enrich_listings, parse_listings
from dinescope.schema import CLEANED_LISTINGS, UPDATES
from dinescope.sources.csv_syntax import READABLE
from dinescope.sources.deliveries import (
    get_accepted_records,
    parse_deliveries,
    rejected_files,
)
from dinescope.sources.scrape import read_zones
from dinescope.sources.scratch import new_scratch_path
from dinescope.sources.tables import append_batches, read_appended
from dinescope.streaming.feeds import (
    deduplicate_stream,
    read_delivery_feed,
    read_feed,
    write_micro_batches,
)


def stream_clean_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and deduplicate listings from delivered CSV files as they arrive.

    `source` contains a delivery log or the files themselves, each with a unique name. The job
    appends to `cleaned_listings` and records unreadable files in `rejected_files`.
    """
    output = output or new_scratch_path(spark, "clean-files")
    zones_df = read_zones(spark, zones or source)
    records_df = parse_listings(parse_deliveries(read_delivery_feed(spark, source)))

    # Accepted records and rejected files share one stream. Only fingerprints are kept in state.
    listing_columns = get_accepted_records(records_df).drop("file_name").columns
    is_readable = F.col("status") == READABLE
    dedup_key = F.when(is_readable, fingerprint(listing_columns)).otherwise(
        fingerprint(["file_id"])
    )
    keyed_df = records_df.withColumn("identity", dedup_key).drop(*UNUSED_COLUMNS)
    deduplicated_df = deduplicate_stream(keyed_df, "identity")

    def clean_batch(df: DataFrame) -> DataFrame:
        return enrich_listings(get_accepted_records(df), zones_df).select(
            CLEANED_LISTINGS.columns
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = {
            CLEANED_LISTINGS.name: clean_batch(batch_df),
            "rejected_files": rejected_files(batch_df),
        }
        append_batches(tables, output, str(batch_id))

    write_micro_batches(
        deduplicated_df, write_batch, output, CLEANED_LISTINGS.name, every
    )
    return read_appended(spark, output, CLEANED_LISTINGS.name, CLEANED_LISTINGS.schema)


def stream_clean_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate and clean the change feed, writing each update exactly once.

    Appends to `cleaned_updates`. Updates missing a listing ID or time go to `rejected_updates`.
    """
    output = output or new_scratch_path(spark, "clean-updates")
    zones_df = read_zones(spark, zones or source)
    deduplicated_df = deduplicate_stream(read_feed(spark, source, UPDATES), "update_id")

    def clean_batch(updates_df: DataFrame) -> DataFrame:
        return changes.clean_updates(
            changes.filter_valid_updates(updates_df), zones_df
        ).select(
            "update_id",
            "listing_id",
            "scraped_at",
            "removed",
            changes.is_late().alias("late"),
            *changes.STATE_COLUMNS,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = changes.rejected_updates(batch_df)
        tables = {
            "cleaned_updates": clean_batch(batch_df),
            "rejected_updates": rejected_df,
        }
        append_batches(tables, output, str(batch_id))

    write_micro_batches(deduplicated_df, write_batch, output, "cleaned_updates", every)
    return read_appended(
        spark, output, "cleaned_updates", clean_batch(deduplicated_df).schema
    )
