"""Dimension member extraction, surrogate key assignment and key lookup.

The four dimensions are processed together, as rows of `dimension`, `member`, `zone` and
`member_id`, so that they share a single scan and shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.functions.text import null_if_missing
from dinescope.listings.cleaning import listing_id
from dinescope.operators.joins import fits_broadcast, lookup_join, union_all
from dinescope.operators.ordering import with_row_number
from dinescope.schema import DIMENSIONS, LOCATION, Dimension, Table
from dinescope.sources.scratch import materialize
from dinescope.warehouse.screening import SOURCE_COLUMNS
from dinescope.warehouse.star import Star

_NATURAL_KEY = ["dimension", "member"]


def incoming_members(accepted: DataFrame) -> DataFrame:
    """Return the distinct dimension members in accepted listings, using exact string matching."""
    stack_args = ", ".join(
        f"'{d.name}', {d.label}, {_zone_expr(d)}" for d in DIMENSIONS
    )
    return (
        accepted.selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member, zone)"
        )
        .filter("member IS NOT NULL")
        .distinct()
    )


def get_stored_members(star: Star) -> DataFrame:
    """Return the union of the warehouse's four dimension tables."""
    return union_all(
        star[d].selectExpr(
            f"'{d.name}' AS dimension",
            f"{d.label} AS member",
            f"{_zone_expr(d)} AS zone",
            f"{d.key} AS member_id",
        )
        for d in DIMENSIONS
    )


def count_key_usage(star: Star) -> DataFrame:
    """Count the `facts` per foreign key value, including orphaned keys."""
    stack_args = ", ".join(f"'{d.name}', {d.key}" for d in DIMENSIONS)
    return (
        star.facts.selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member_id)"
        )
        .filter("member_id IS NOT NULL")
        .groupBy("dimension", "member_id")
        .agg(F.count("*").alias("facts"))
    )


def prune_dimensions(listings: DataFrame, star: Star) -> Star:
    """Keep only members the listings reference, so a small batch never shuffles a dimension."""
    return Star(
        lambda d: star[d].join(
            listings.select(d.label).distinct(), d.label, "left_semi"
        )
    )


def find_new_members(members: DataFrame, star: Star) -> DataFrame:
    """Return the members whose natural key isn't in the warehouse yet."""
    return members.join(
        get_stored_members(star).select(_NATURAL_KEY).distinct(),
        _NATURAL_KEY,
        "left_anti",
    )


def get_max_ids(star: Star, tables: tuple[Table, ...] = DIMENSIONS) -> dict[str, int]:
    """Return each table's maximum id, floored at 0 so that new ids are always positive."""
    max_ids = union_all(
        star[t].selectExpr(f"'{t.name}' AS name", f"greatest(max({t.key}), 0) AS id")
        for t in tables
    )
    return dict(max_ids.collect())


def with_member_ids(
    members: DataFrame, above: Mapping[str, int] | None = None
) -> DataFrame:
    """Assign sequential ids per dimension alphabetically, starting at 1 or after its `above` id."""
    offsets = [
        F.when(F.col("dimension") == name, max_id)
        for name, max_id in (above or {}).items()
    ]
    member_id = F.col("row_number") + F.coalesce(*offsets, F.lit(0))
    numbered = with_row_number(members, ["dimension"], ["member", "zone"])
    return numbered.select(*members.columns, member_id.alias("member_id"))


def dimension_rows(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension's members and their ids, conformed to its table schema."""
    source_columns = {
        dimension.key: "member_id",
        dimension.label: "member",
        "zone": "zone",
    }
    select_exprs = (
        f"{source_columns.get(name, 'NULL')} AS {name}" for name in dimension.columns
    )
    dimension_members = members.filter(F.col("dimension") == dimension.name)
    return dimension_members.selectExpr(*select_exprs).to(dimension.schema)


def with_surrogate_keys(listings: DataFrame, star: Star) -> DataFrame:
    """Add the four surrogate keys by joining on natural keys. Unmatched rows get a null key.

    If a natural key has several ids, the latest is used to avoid join fan-out.
    """
    result = listings
    for dimension in DIMENSIONS:
        latest_id = F.max(dimension.key).alias(dimension.key)
        key_lookup = star[dimension].groupBy(dimension.label).agg(latest_id)
        result = lookup_join(
            result, key_lookup, dimension.label, "left", spread_like=listings
        )
    return result


def resolve_keys(cleaned: DataFrame, star: Star) -> DataFrame:
    """Look up the surrogate keys for cleaned listings in an existing warehouse."""
    natural_keys = (
        null_if_missing(F.col(SOURCE_COLUMNS[d.label])).alias(d.label)
        for d in DIMENSIONS
    )
    listing = F.struct(listing_id(cleaned), "name", "zone")
    listings = cleaned.select(listing.alias("listing"), *natural_keys)
    if not all(fits_broadcast(star[dimension]) for dimension in DIMENSIONS):
        listings = materialize(listings)
    return with_surrogate_keys(listings, star).select(
        "listing.*", *(d.key for d in DIMENSIONS)
    )


def _zone_expr(dimension: Dimension) -> str:
    return "zone" if dimension == LOCATION else "CAST(NULL AS string)"
