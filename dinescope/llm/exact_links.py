"""Verify links within each candidate group by comparing full shingle sets.

Each group is compared in tiles of bounded size. A tile emits one edge per member, to the first
member of its connected component. Large groups take two passes. The first adds a few pivots to each
block, which connects a cluster of near-duplicates at linear cost. The second compares only the
members outside that cluster with all others. If there are many such members, the provably isolated
ones are pruned first. Every link is therefore either found directly or implied transitively.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.llm.common.key_filter import bloom_prefilter
from dinescope.llm.common.steps import store
from dinescope.llm.kernels.minwise import component_labels, similar_pairs
from dinescope.llm.kernels.runs import from_binary, to_list
from dinescope.operators.joins import lookup_join
from dinescope.operators.ordering import top_n_per_group

_BLOCK_SHINGLES = 1 << 19
_PIVOTS = 6
# Above this many outer blocks, pruning by shingle counts costs less than the tiles it eliminates.
_FEW_BLOCKS = 8


def find_exact_links(
    groups: DataFrame, shingle_sets: DataFrame, percent: int, block_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all similar pairs in groups.

    `a` and `b` are set ids. `groups` comes from `find_candidate_groups`, and `shingle_sets` holds
    the `shingles` of each `set_id` in them.
    """
    num_blocks = _block_count(F.lit(True), block_size).alias("blocks")
    large_groups = store(groups.groupBy("anchor").agg(num_blocks).filter("blocks > 1"))
    members = lookup_join(groups, large_groups, "anchor", "left").fillna({"blocks": 1})
    large_group_members = members.filter("blocks > 1")
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pivots = top_n_per_group(large_group_members, ["anchor"], ["rank"], _PIVOTS).drop(
        "position"
    )
    tile_assignments = members.withColumn("tile", F.pmod("rank", "blocks")).unionByName(
        pivots.withColumn("tile", block_ids)
    )
    links = _compare_within_tiles(tile_assignments, shingle_sets, percent)
    if not large_groups.isEmpty():
        large_group_members = store(
            _flag_largest_component(
                large_group_members, lookup_join(links, large_groups, "anchor")
            )
        )
        shingle_sets = bloom_prefilter(shingle_sets, large_group_members, "set_id")
        block_counts = store(_count_group_blocks(large_group_members, block_size))
        groups_to_prune = block_counts.filter(F.col("outer") > _FEW_BLOCKS)
        if not groups_to_prune.isEmpty():
            isolated = find_isolated_members(
                lookup_join(large_group_members, groups_to_prune, "anchor"),
                shingle_sets,
                percent,
            )
            large_group_members = store(
                large_group_members.join(isolated, ["anchor", "set_id"], "left_anti")
            )
            block_counts = store(_count_group_blocks(large_group_members, block_size))
        links = links.unionByName(
            _compare_within_tiles(
                _assign_second_pass_tiles(large_group_members, block_counts),
                shingle_sets,
                percent,
            )
        )
    return links.filter("set_id != leader").selectExpr("set_id AS a", "leader AS b")


def find_isolated_members(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the `anchor` and `set_id` of members with too many unique shingles to have a link.

    If `own` of a set's shingles occur in no other member, every intersection with it excludes them,
    and every union includes them plus an entire other set. This bounds its Jaccard similarity.
    """

    def decode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = to_list(*from_binary(batch["shingles"], np.int64))
            yield batch.select(["anchor", "set_id"]).append_column("keys", keys)

    unique_shingle_counts = (
        members.select("anchor", "set_id")
        .join(shingle_sets, "set_id")
        .mapInArrow(decode_shingles, "anchor bigint, set_id binary, keys array<bigint>")
        .select("anchor", "set_id", F.explode("keys").alias("key"))
        .groupBy("anchor", "key")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter("holders = 1")
        .groupBy("anchor", "set_id")
        .agg(F.count("*").alias("own"))
    )
    min_sizes = store(members.groupBy("anchor").agg(F.min("size").alias("smallest")))
    member_stats = lookup_join(members, min_sizes, "anchor").join(
        unique_shingle_counts, ["anchor", "set_id"]
    )
    is_isolated = f"100 * (size - own) < {percent} * greatest(size, own + smallest)"
    return member_stats.filter(is_isolated).select("anchor", "set_id")


def _block_count(condition: Column, block_size: int) -> Column:
    """Return an aggregate counting the blocks that matching members need, by count and by size."""
    num_members = F.count_if(condition)
    num_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
    return F.least(
        num_members,
        F.ceil(F.greatest(num_members / block_size, num_shingles / _BLOCK_SHINGLES)),
    )


def _flag_largest_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add an `inside` flag marking the members of each group's largest component so far."""
    component_sizes = links.groupBy("anchor", "leader").count()
    largest = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "leader")).alias("top")
    )
    component_members = lookup_join(
        links, store(largest.select("anchor", "top.leader")), ["anchor", "leader"]
    )
    inside_flags = component_members.select(
        "anchor", "set_id", F.lit(True).alias("inside")
    ).distinct()
    return members.join(inside_flags, ["anchor", "set_id"], "left").fillna(
        {"inside": False}
    )


def _count_group_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Count `outer` and `inner` blocks for groups with members outside their largest component."""
    outer, inner = (
        _block_count(condition, block_size)
        for condition in (~F.col("inside"), F.col("inside"))
    )
    block_counts = members.groupBy("anchor").agg(
        outer.alias("outer"), inner.alias("inner")
    )
    return block_counts.filter(F.col("outer") > 0)


def _assign_second_pass_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign members to tiles that pair each outer block with every block in its group."""
    is_inside = F.col("inside")
    outer = F.col("outer")
    inner = F.col("inner")
    block_id = F.when(is_inside, outer + F.pmod("rank", inner)).otherwise(
        F.pmod("rank", outer)
    )
    paired_block_ids = F.sequence(
        F.lit(0), F.when(is_inside, outer).otherwise(outer + inner) - 1
    )
    return (
        lookup_join(members, block_counts, "anchor")
        .withColumn("met", F.explode(paired_block_ids))
        .withColumn(
            "tile",
            F.least(block_id, "met") * (outer + inner) + F.greatest(block_id, "met"),
        )
    )


def _compare_within_tiles(
    tile_assignments: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return each member's `leader` per tile: the lowest-ranked member of its component."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        leader_indices = component_labels(
            similar_pairs(*from_binary(tile["shingles"], np.uint64), percent)
        )
        return tile.select(["anchor", "set_id"]).append_column(
            "leader", tile["set_id"].take(leader_indices)
        )

    # A set has at most one assignment per block of its groups, so no `set_id` is a hot key.
    tile_members = tile_assignments.select("anchor", "tile", "set_id", "rank").join(
        shingle_sets, "set_id"
    )
    tiles = tile_members.groupBy("anchor", "tile")
    return store(
        tiles.applyInArrow(compare_tile, "anchor bigint, set_id binary, leader binary")
    )
