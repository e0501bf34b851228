"""Fuzzy matching and entity resolution for locations, names and outlets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.functions.text import fingerprint, fold_name, normalize_text
from dinescope.operators.components import connected_components
from dinescope.operators.joins import lookup_join
from dinescope.operators.projection import with_columns_no_pushdown
from dinescope.operators.spelling import fuzzy_join
from dinescope.sources.scratch import checkpoint, materialize, staged

# Listings belong to the same outlet if they match on any one of these composite keys.
OUTLET_MATCH_KEYS = (("name", "phone"), ("name", "address", "location"))


def suggest_zones(raw: DataFrame, zones: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each unmapped location, suggest the closest known one by edit distance and its zone."""
    counts = (
        raw.dropna(subset="location")
        .groupBy("location")
        .agg(F.count("*").alias("listings"))
    )
    unmapped = checkpoint(counts.join(zones, "location", "left_anti"))
    candidates = zones.select(
        F.col("location").alias("suggested_location"),
        F.col("zone").alias("suggested_zone"),
        normalize_text("location").alias("known_text"),
    )
    suggestion_cols = ["suggested_location", "suggested_zone"]
    normalized = unmapped.withColumn("text", normalize_text("location"))
    matches = fuzzy_join(
        normalized, "text", candidates, "known_text", max_edits
    ).select(*unmapped.columns, F.struct("distance", *suggestion_cols).alias("match"))
    return (
        matches.unionByName(unmapped, allowMissingColumns=True)
        .groupBy(*unmapped.columns)
        .agg(F.min("match").alias("best"))
        .select(
            *unmapped.columns,
            *(f"best.{name}" for name in (*suggestion_cols, "distance")),
        )
    )


def name_variants(raw: DataFrame) -> DataFrame:
    """Return names with multiple spellings, along with the most common spelling of each."""
    spellings = (
        raw.dropna(subset="name").groupBy("name").agg(F.count("*").alias("listings"))
    )
    most_common = F.min(F.struct(-F.col("listings"), "name"))["name"]
    return (
        with_columns_no_pushdown(spellings, {"folded_name": fold_name("name")})
        .filter("folded_name != ''")
        .groupBy("folded_name")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("listings").alias("listings"),
            most_common.alias("preferred_name"),
        )
        .filter("spellings >= 2")
    )


def link_outlets(raw: DataFrame) -> DataFrame:
    """Group listing ids into outlets using connected components over shared match keys.

    Each id is linked only to the smallest id with the same match key, so the edge count is linear
    rather than quadratic, even if a million listings share a phone number.
    """
    listings = raw.dropna(subset="listing_id").withColumn(
        "name", normalize_text("name")
    )
    match_key = F.explode(
        F.array(*(_match_key(columns) for columns in OUTLET_MATCH_KEYS))
    )
    listing_keys = listings.select(
        F.col("listing_id").alias("a"), match_key.alias("evidence")
    ).dropna()
    with staged(listing_keys) as staged_keys:
        shared_keys = materialize(
            staged_keys.groupBy("evidence")
            .agg(F.min("a").alias("b"), F.max("a").alias("last"))
            .filter("b < last")
            .drop("last")
        )
        edges = lookup_join(staged_keys, shared_keys, "evidence").filter("a != b")
        components = connected_components(edges)

    outlets = components.groupBy("component").agg(
        F.min("node").alias("outlet_id"), F.count("*").alias("outlet_listings")
    )
    linked = lookup_join(components, outlets, "component").withColumnRenamed(
        "node", "listing_id"
    )
    return (
        listings.select("listing_id")
        .distinct()
        .join(linked, "listing_id", "left")
        .select(
            "listing_id",
            F.coalesce("outlet_id", "listing_id").alias("outlet_id"),
            F.coalesce("outlet_listings", F.lit(1)).alias("outlet_listings"),
        )
    )


def _match_key(columns: tuple[str, ...]) -> Column:
    """Return a fingerprint of the columns, or null if any of them is null or empty."""
    return F.when(
        F.expr(" AND ".join(f"{name} != ''" for name in columns)), fingerprint(columns)
    )
