"""Dimension upserts that avoid duplicate members and preserve existing surrogate keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.operators.joins import lookup_join, union_all
from dinescope.schema import CUISINE, LOCATION, RESTAURANT, RESTAURANT_TYPE
from dinescope.sources.scratch import staged
from dinescope.sources.tables import (
    append_batch,
    list_batches,
    has_batch,
    in_batch,
    read_table,
)
from dinescope.warehouse.members import (
    dimension_rows,
    get_max_ids,
    get_stored_members,
    find_new_members,
    with_member_ids,
)
from dinescope.warehouse.star import Star
from dinescope.warehouse.storage import append_star, write_star

MERGE_LOG_TABLE = "member_merges"


def plan_merge(members: DataFrame, folder: str, batch: str) -> None:
    """Write the members to insert, their ids and every location's zone to the merge log.

    The log is written before any dimension changes, so an interrupted merge can resume from it.
    """
    star = Star.read(members.sparkSession, folder)
    is_location = F.col("dimension") == LOCATION.name
    with staged(members) as incoming:
        inserts = with_member_ids(
            find_new_members(incoming, star), above=get_max_ids(star)
        )
        new_zones = incoming.filter(is_location).selectExpr(
            "member", "zone AS new_zone"
        )
        existing_locations = get_stored_members(star).filter(is_location)
        locations = lookup_join(
            existing_locations, new_zones, "member", "left"
        ).selectExpr(
            "dimension",
            "member",
            "coalesce(new_zone, zone) AS zone",
            "member_id",
            "IF(new_zone != zone, 'updated', 'kept') AS action",
        )
        plan = locations.unionByName(inserts.withColumn("action", F.lit("inserted")))
        append_batch(plan, folder, MERGE_LOG_TABLE, batch)


def list_planned_merges(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the batches whose plan is fully written to the merge log."""
    started_batches = list_batches(spark, folder, MERGE_LOG_TABLE)
    return [
        batch
        for batch in started_batches
        if has_batch(spark, folder, MERGE_LOG_TABLE, batch)
    ]


def apply_merge(spark: SparkSession, folder: str, batch: str) -> bool:
    """Apply a planned merge and return True, or return False if it was already applied.

    Only the location dimension is overwritten; new members are appended to the other dimensions.
    """
    # Restaurants are written last, so their batch acts as the commit marker for the merge.
    if has_batch(spark, folder, RESTAURANT.name, batch):
        return False
    plan = read_table(spark, folder, MERGE_LOG_TABLE).filter(
        in_batch(MERGE_LOG_TABLE, batch)
    )
    planned_dims = Star(partial(dimension_rows, plan))
    write_star(planned_dims, folder, (LOCATION,))
    append_star(planned_dims, folder, batch, (CUISINE, RESTAURANT_TYPE))
    append_star(planned_dims, folder, batch, (RESTAURANT,))
    return True


def build_merge_report(
    spark: SparkSession, folder: str, batches: Sequence[str]
) -> DataFrame:
    """Return every stored member with its net `action` across the given merges."""
    merge_log = read_table(spark, folder, MERGE_LOG_TABLE)
    actions = (
        union_all(
            merge_log.filter(in_batch(MERGE_LOG_TABLE, batch)) for batch in batches
        )
        .filter("action != 'kept'")
        .groupBy("dimension", "member_id")
        .agg(F.max_by("action", F.col("action") == "inserted").alias("action"))
    )
    return (
        get_stored_members(Star.read(spark, folder))
        .join(actions, ["dimension", "member_id"], "left")
        .fillna({"action": "kept"})
        .withColumn("old_id", F.when(F.col("action") != "inserted", F.col("member_id")))
        .select("dimension", "member", "old_id", "zone", "action", "member_id")
    )
