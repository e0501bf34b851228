"""Streaming job that loads the change feed into a star schema."""

from pyspark.sql import DataFrame, SparkSession

from dinescope.errors import SetupError
from dinescope.listings.changes import clean_updates, is_removal
from dinescope.plans.folders import resolve_warehouse_output
from dinescope.schema import FACT, RESTAURANT, UPDATES
from dinescope.sources.files import exists
from dinescope.sources.scrape import read_zones
from dinescope.streaming.feeds import (
    deduplicate_stream,
    checkpoint_path,
    read_feed,
    write_micro_batches,
)
from dinescope.warehouse.feeding import FeedLoader
from dinescope.warehouse.screening import validate_listings
from dinescope.warehouse.star import Star
from dinescope.warehouse.storage import create_star


def stream_load_star(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each observation as one fact row, inserting dimension members when they first appear.

    The output folder is a warehouse that every report can read. The fact key is the `update_id`.
    """
    output = resolve_warehouse_output(spark, source, output)
    deduplicated_df = deduplicate_stream(
        read_feed(spark, source, UPDATES).filter(~is_removal()), "update_id"
    )
    cleaned_df = clean_updates(deduplicated_df, read_zones(spark, zones or source))
    create_star(spark, output)
    has_checkpoint = exists(spark, checkpoint_path(output, FACT.name))
    if not has_checkpoint and not Star.read(spark, output).facts.isEmpty():
        raise SetupError(
            f"{output} holds facts of another load, whose ids the stream could repeat"
        )

    loader = FeedLoader(spark, output, "update_id")
    write_micro_batches(
        validate_listings(cleaned_df), loader.load, output, FACT.name, every
    )
    return (
        Star.read(spark, output)
        .wide(RESTAURANT.key)
        .withColumnRenamed(FACT.key, "update_id")
    )
