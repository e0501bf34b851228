"""Clean raw listings: parse, deduplicate, and enrich with zone and primary cuisine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.functions.parsing import (
    parse_cost,
    parse_rating,
    parse_yes_no,
    primary_cuisine,
)
from dinescope.functions.text import fingerprint, quoted
from dinescope.operators.joins import lookup_join

# Fallback zone for locations missing from the lookup table.
DEFAULT_ZONE = "Other"

# Large columns that are needed for deduplication but are not read downstream.
UNUSED_COLUMNS = ("phone", "dish_liked", "reviews_list", "menu_item")

PARSERS = {
    "rate": parse_rating,
    "approx_cost": parse_cost,
    "online_order": parse_yes_no,
    "book_table": parse_yes_no,
}


def parse_listings(raw: DataFrame) -> DataFrame:
    """Replace the raw rating, cost and two flag columns with their parsed, typed values."""
    parsed = raw.withColumns(
        {name: parser(F.col(name)) for name, parser in PARSERS.items()}
    )
    return parsed.withColumnRenamed("approx_cost", "approx_cost_for_two")


def deduplicate_listings(
    raw: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse the listings and deduplicate them on all columns.

    Rows that differ only in rating format are duplicates; rows with different phone numbers are not.
    Only `columns` are returned, by default all except `UNUSED_COLUMNS`. The remaining string
    columns are compared as a single fingerprint, so review text is never shuffled.
    """
    parsed = parse_listings(raw)
    output_cols = columns or [
        name for name in parsed.columns if name not in UNUSED_COLUMNS
    ]
    hash_cols = [
        name
        for name, dtype in parsed.dtypes
        if dtype == "string" and name not in output_cols
    ]
    hashed = parsed.withColumn("_texts", fingerprint(hash_cols)).drop(*hash_cols)
    return hashed.distinct().select(*map(quoted, output_cols))


def listing_id(listings: DataFrame) -> Column:
    """Return the `listing_id` column, or a null column if the scrape has no ids."""
    id_col = (
        F.col("listing_id")
        if "listing_id" in listings.columns
        else F.lit(None).cast("bigint")
    )
    return id_col.alias("listing_id")


def with_zone(listings: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `zone` by exact match on `location`, falling back to the default zone."""
    joined = lookup_join(listings.drop("zone"), zones, "location", "left")
    other_cols = [quoted(name) for name in listings.columns if name != "zone"]
    return joined.select(
        *other_cols, F.coalesce("zone", F.lit(DEFAULT_ZONE)).alias("zone")
    )


def enrich_listings(parsed: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the two derived columns, `zone` and `primary_cuisine`."""
    return with_zone(parsed, zones).withColumn(
        "primary_cuisine", primary_cuisine("cuisines")
    )


def clean_raw_listings(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean listings with one shuffle. Extra columns are preserved and used in deduplication."""
    return enrich_listings(deduplicate_listings(raw), zones)


def get_cleaned_locations(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the location and zone of each cleaned listing, without shuffling other text."""
    return with_zone(deduplicate_listings(raw, ["location"]), zones)


def filter_default_zone(listings: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep listings that resolve to the default zone. Can be applied before cleaning."""
    return lookup_join(
        listings, zones.filter(zones.zone != DEFAULT_ZONE), "location", "left_anti"
    )


def zone_distribution(cleaned: DataFrame) -> DataFrame:
    """Count listings per zone, largest first."""
    counts = cleaned.groupBy("zone").agg(F.count("*").alias("listings"))
    return counts.orderBy(F.desc("listings"), "zone")


def unmapped_locations(cleaned: DataFrame) -> DataFrame:
    """Count listings per location in the default zone, most frequent first."""
    return (
        cleaned.filter((F.col("zone") == DEFAULT_ZONE) & F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count("*").alias("listings"))
        .orderBy(F.desc("listings"), "location")
    )
