"""Repair and cleanup operations for a warehouse that has been loaded more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.listings.cleaning import with_zone
from dinescope.operators.joins import lookup_join
from dinescope.schema import DIMENSIONS, FACT, LOCATION, Dimension
from dinescope.warehouse.members import count_key_usage, get_stored_members
from dinescope.warehouse.star import Star


def find_unused_members(star: Star) -> DataFrame:
    """Return the dimension members that no fact references."""
    unused = get_stored_members(star).join(
        count_key_usage(star), ["dimension", "member_id"], "left_anti"
    )
    return unused.select("dimension", "member_id", "member")


def find_duplicate_members(star: Star) -> DataFrame:
    """Map each duplicate member to its `surviving_id`, the lowest id with the same attributes."""
    members = get_stored_members(star).select(
        "member_id", F.struct("dimension", "member", "zone").alias("text")
    )
    survivors = (
        members.groupBy("text")
        .agg(F.min("member_id").alias("surviving_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup_join(members, survivors, "text").filter(
        "member_id != surviving_id"
    )
    return duplicates.select("text.dimension", "member_id", "surviving_id")


def deduplicate_members(star: Star, duplicates: DataFrame) -> Star:
    """Drop duplicate members and remap foreign keys, adding a `keys_changed` count to each fact."""

    def get_key_mapping(dimension: Dimension) -> DataFrame:
        dimension_duplicates = duplicates.filter(F.col("dimension") == dimension.name)
        return dimension_duplicates.select(
            F.col("member_id").alias(dimension.key), "surviving_id"
        )

    facts = star.facts.withColumn("keys_changed", F.lit(0))
    for dimension in DIMENSIONS:
        column_updates = {
            dimension.key: F.coalesce("surviving_id", dimension.key),
            "keys_changed": F.expr(
                "keys_changed + CAST(surviving_id IS NOT NULL AS int)"
            ),
        }
        facts = lookup_join(facts, get_key_mapping(dimension), dimension.key, "left")
        facts = facts.withColumns(column_updates).drop("surviving_id")
    dimensions = {
        d: star[d].join(get_key_mapping(d), d.key, "left_anti") for d in DIMENSIONS
    }
    return Star.of({**dimensions, FACT: facts})


def reassign_zones(star: Star, zones: DataFrame) -> DataFrame:
    """Return the location dimension with every zone refreshed from the lookup table."""
    locations = star[LOCATION].withColumn("location", F.col("neighbourhood"))
    return with_zone(locations, zones).to(LOCATION.schema)


def find_zone_changes(star: Star, new_locations: DataFrame) -> DataFrame:
    """Return the locations whose zone differs in `new_locations`, with affected listing counts."""
    listing_counts = star.facts.groupBy(LOCATION.key).agg(
        F.count("*").alias("listings")
    )
    return (
        star[LOCATION]
        .withColumnRenamed("zone", "old_zone")
        .join(
            new_locations.select(LOCATION.key, F.col("zone").alias("new_zone")),
            LOCATION.key,
        )
        .filter("old_zone != new_zone")
        .join(listing_counts, LOCATION.key, "left")
        .fillna({"listings": 0})
    )
