"""Candidate generation by chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

All sets start at the root of each tree. A node samples a few signature positions and assigns each
set to one child per position, keyed by the set's MinHash token at that position. Small nodes compare
all pairs of sketches. If a large node consists mostly of near-duplicates, which branching would
never separate, they are emitted as one group and pruned from the tree. Trees are expanded in
parallel, with one shuffle per level, until a node is small enough for one task to finish its subtree.

Pairs are never materialized as rows. The output is groups of sets, where similar sets share a group.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.llm.common.key_filter import bloom_prefilter
from dinescope.llm.common.steps import store
from dinescope.llm.kernels.minwise import (
    WORDS_PER_BIT_PLANE,
    SKETCH_BITS,
    SIGNATURE_LENGTH,
    expected_distance,
    component_labels,
    distance_threshold,
    sketch_distances,
    subtree_leaves,
    trees_needed,
)
from dinescope.llm.kernels.runs import run_offsets
from dinescope.operators.joins import lookup_join, union_all

# Probability that the sketch filter rejects a pair of sets at the similarity threshold.
SKETCH_FALSE_NEGATIVE_RATE = 1e-6
# A set is a near-duplicate of a pivot if their similarity reaches this fraction of the threshold.
_NEAR_FRACTION = 0.85
# Maximum node size for one task, as a multiple of the leaf size, and the levels that task expands.
_LEAVES_PER_TASK = 16
_LEVELS_IN_TASK = 4

_GROUPS_SCHEMA = "anchor bigint, rank bigint"


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int, seed: int
) -> DataFrame:
    """Return each group member's `anchor` and input columns, except `signature` and `sketch`.

    Besides those two, `sets` must have `rank`: a hash that orders the sets randomly and identifies
    them in the trees. Sets with colliding ranks are also added to each other's groups.
    Trees are added until a pair exactly at `threshold` is found with probability `recall`, even on
    the deepest path. Groups are keyed by their lowest rank, which deduplicates them across trees.
    """
    groups, num_trees, required_trees = [], 0, trees_needed(threshold, recall, depth=8)
    while num_trees < required_trees:
        roots = F.array(
            *(
                F.xxhash64(F.lit(seed), F.lit(tree))
                for tree in range(num_trees, required_trees)
            )
        )
        levels = list(
            _grow_trees(sets.withColumn("nodes", roots), threshold, leaf_size)
        )
        groups += levels
        num_trees, required_trees = required_trees, trees_needed(
            threshold, recall, len(levels) + _LEVELS_IN_TASK
        )
    memberships = store(union_all(groups).distinct())
    return store(memberships.join(sets.drop("signature", "sketch"), "rank"))


def _grow_trees(
    frontier: DataFrame, threshold: float, leaf_size: int
) -> Iterator[DataFrame]:
    """Yield the groups at each level. `frontier` has one row per set, with its current `nodes`."""
    radius = expected_distance(_NEAR_FRACTION * threshold)
    is_near_duplicate = F.col("distance") <= radius
    # By the triangle inequality, every match of a near-duplicate is within this distance of the pivot.
    is_candidate = F.col("distance") <= radius + distance_threshold(
        threshold, SKETCH_FALSE_NEGATIVE_RATE
    )
    while True:
        children = _expand_frontier(frontier, threshold)
        large_nodes = store(_find_large_nodes(children, leaf_size * _LEAVES_PER_TASK))
        if large_nodes.isEmpty():
            yield _finish_subtrees(children, threshold, leaf_size)
            return
        small_nodes = lookup_join(
            children, large_nodes.select("node"), "node", "left_anti"
        )
        members = store(_distances_to_pivots(children, large_nodes, frontier))
        members = lookup_join(
            members,
            store(_find_dense_nodes(members, is_near_duplicate)),
            "node",
            "left",
        )
        dense_groups = members.filter(F.col("anchor").isNotNull() & is_candidate)
        leaf_groups = _finish_subtrees(small_nodes, threshold, leaf_size)
        yield leaf_groups.unionByName(dense_groups.select("anchor", "rank"))

        remaining = members.filter(F.col("anchor").isNull() | ~is_near_duplicate)
        nodes = store(
            remaining.groupBy("rank").agg(F.collect_set("node").alias("nodes"))
        )
        prefiltered = bloom_prefilter(frontier.drop("nodes"), nodes, "rank")
        frontier = store(prefiltered.join(nodes, "rank"))


def _expand_frontier(frontier: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to its child nodes. A node samples 1 / threshold positions on average."""
    fractional_part, integer_part = math.modf(1 / threshold)
    has_extra_branch = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < fractional_part * (
        1 << 20
    )
    branches = F.sequence(F.lit(1), int(integer_part) + has_extra_branch.cast("int"))
    token = F.col("signature")[
        F.pmod(F.xxhash64("node", "branch"), F.lit(SIGNATURE_LENGTH))
    ]
    return (
        frontier.withColumn("node", F.explode("nodes"))
        .withColumn("branch", F.explode(branches))
        .select(F.xxhash64("node", "branch", token).alias("node"), "rank", "sketch")
    )


def _find_large_nodes(children: DataFrame, limit: int) -> DataFrame:
    """Return nodes too large for one task, each with a random member's rank as its `pivot`."""
    random_pivot = F.expr("min(rank ^ node) ^ node").alias("pivot")
    nodes = children.groupBy("node").agg(F.count("*").alias("members"), random_pivot)
    return nodes.filter(F.col("members") > limit).drop("members")


def _distances_to_pivots(
    children: DataFrame, large_nodes: DataFrame, frontier: DataFrame
) -> DataFrame:
    pivots = store(
        large_nodes.join(
            frontier.selectExpr("rank AS pivot", "sketch AS centre"), "pivot"
        )
    )
    members = lookup_join(children, pivots, "node")
    return members.select(
        "node", "rank", _sketch_distance("sketch", "centre").alias("distance")
    )


def _find_dense_nodes(members: DataFrame, is_near_duplicate: Column) -> DataFrame:
    """Return nodes where at least half the members are near-duplicates of the pivot.

    The `anchor` is the lowest rank among those near-duplicates.
    """
    anchor = F.min(F.when(is_near_duplicate, F.col("rank"))).alias("anchor")
    nodes = members.groupBy("node").agg(
        anchor, F.avg(is_near_duplicate.cast("int")).alias("share")
    )
    return nodes.filter("share >= 0.5").drop("share")


def _sketch_distance(sketch: str, other: str) -> Column:
    def build_mismatch_mask(word: int) -> str:
        planes = range(word, SKETCH_BITS * WORDS_PER_BIT_PLANE, WORDS_PER_BIT_PLANE)
        return " | ".join(f"({sketch}[{index}] ^ {other}[{index}])" for index in planes)

    return F.expr(
        " + ".join(
            f"bit_count({build_mismatch_mask(word)})"
            for word in range(WORDS_PER_BIT_PLANE)
        )
    )


def _finish_subtrees(nodes: DataFrame, threshold: float, leaf_size: int) -> DataFrame:
    """Expand nodes down to their leaves and group the sets in each leaf by sketch distance."""
    max_distance = distance_threshold(threshold, SKETCH_FALSE_NEGATIVE_RATE)

    def find_leaf_groups(node: int, sketches: np.ndarray) -> Iterator[np.ndarray]:
        for leaf in subtree_leaves(
            sketches, threshold, leaf_size, _LEVELS_IN_TASK, node
        ):
            adjacency = sketch_distances(sketches[leaf]) <= max_distance
            if np.count_nonzero(adjacency) > len(adjacency):
                labels = component_labels(adjacency)
                yield np.array([leaf[labels], leaf])[:, np.bincount(labels)[labels] > 1]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            sketches = (
                members["sketch"]
                .flatten()
                .to_numpy()
                .reshape(-1, SKETCH_BITS * WORDS_PER_BIT_PLANE)
            )
            bounds = pairwise(run_offsets(batch["members"].value_lengths().to_numpy()))
            groups = [
                start + local_indices
                for node, (start, end) in zip(
                    batch["node"].to_pylist(), bounds, strict=True
                )
                for local_indices in find_leaf_groups(node, sketches[start:end])
            ]
            if groups:
                anchor_indices, member_indices = np.unique(np.hstack(groups), axis=1)
                ranks = members["rank"]
                yield pa.record_batch(
                    {
                        "anchor": ranks.take(anchor_indices),
                        "rank": ranks.take(member_indices),
                    }
                )

    members = F.sort_array(F.collect_list(F.struct("rank", "sketch")))
    members_by_node = (
        nodes.repartition("node").groupBy("node").agg(members.alias("members"))
    )
    return members_by_node.filter("size(members) > 1").mapInArrow(
        process_batches, _GROUPS_SCHEMA
    )
