"""Batch jobs on the change feed. `source` is a directory of tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dinescope.listings import changes, history
from dinescope.plans.folders import cleaned_scrape
from dinescope.schema import UPDATES
from dinescope.session import run_in_parallel
from dinescope.sources.keyed_table import KeyedTable
from dinescope.sources.scrape import read_zones
from dinescope.sources.scratch import leaves_no_scratch, new_scratch_path
from dinescope.sources.tables import read_table, write_table


@leaves_no_scratch
def merge_listing_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
) -> DataFrame:
    """Merge the change feed into the `listings` table, upserting and deleting by listing id.

    The first run seeds the table from the cleaned scrape. Later runs with the same output write
    only the changes, and need only the new feed records because deletes are kept as tombstones.
    Updates missing a listing id or timestamp go to `rejected_updates`.
    """
    output = output or new_scratch_path(spark, "merge")
    updates_df = read_table(spark, source, UPDATES)
    listings_table = KeyedTable(
        spark, output, "listings", ["listing_id"], keep_removals=True
    )
    rejected_df = changes.rejected_updates(updates_df).distinct()
    run_in_parallel(
        spark,
        [
            partial(
                listings_table.create,
                changes.to_merge_target_schema(cleaned_scrape(spark, source, zones)),
            ),
            partial(write_table, rejected_df, output, "rejected_updates"),
        ],
    )
    zones_df = read_zones(spark, zones or source)
    pending_df = changes.get_pending_changes(
        listings_table.read_with_removals(), updates_df, zones_df
    )
    listings_table.apply(pending_df, listings_table.version + 1)
    return listings_table.read().drop("scraped_at")


@leaves_no_scratch
def listing_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the version history of each listing's rating, cost, online ordering and location."""
    versions_df = history.build_listing_versions(read_table(spark, source, UPDATES))
    return write_table(
        versions_df, output or new_scratch_path(spark, "history"), "listing_history"
    )
