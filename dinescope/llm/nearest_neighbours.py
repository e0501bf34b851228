"""Approximate maximum inner product search (MIPS), with one small-world graph per shard.

The index is a regular DataFrame with one row per graph node, and can be stored as Parquet. Rows are
skipped if the id is null, or if the vector is null, all zeros, or has a null or non-finite
component. Vectors are only compared with vectors of the same dimension.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.steps import get_shuffle_partitions, store
from dinescope.llm.kernels.runs import run_offsets, run_indices, places, to_list
from dinescope.llm.kernels.small_world import EMPTY, Graph, scale_vectors
from dinescope.operators.geometry import to_lists, to_matrix
from dinescope.operators.joins import lookup_join
from dinescope.operators.ordering import top_n_per_group
from dinescope.sources.scratch import scratch_space

_NODES_SCHEMA = (
    "dimension int, shard bigint, node int, vec_ids array<bigint>, vector array<double>,"
    " degree int, neighbours array<int>"
)
_MATCHES_SCHEMA = "query_id bigint, query_key bigint, vec_id bigint, score double"

# Approximate number of queries that each task runs against one shard.
_QUERY_BLOCK = 8192


def build_index(
    embeddings: DataFrame,
    shard_size: int = 16_384,
    degree: int = 16,
    beam: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Build an index of `vec_id` and `embedding`, in shards of about `shard_size` rows.

    Rows are hash-partitioned by id and vector, so duplicate vectors are distributed evenly. Within
    a shard, duplicates are merged into one node that lists their `vec_ids`. `neighbours` is a flat
    array: `2 * degree + 1` slots for layer 0, then `degree` for each higher layer of the node.
    `beam` is the beam width used to find a new node's neighbours. Rows are deduplicated by id and
    vector, other columns are ignored, and empty input produces an empty index.
    """
    if shard_size < 1 or degree < 2 or beam < degree:
        raise SetupError("an index needs shard_size >= 1 and beam >= degree >= 2")

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        rng = np.random.default_rng([seed, key[1].as_py()])
        vectors, inverse_indices = np.unique(
            to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        permutation = rng.permutation(len(vectors))
        vectors = vectors[permutation]
        node_ids = np.argsort(permutation)[inverse_indices]
        vec_ids = rows["id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        return pa.table(
            {
                "dimension": pa.repeat(key[0], len(vectors)),
                "shard": pa.repeat(key[1], len(vectors)),
                "node": np.arange(len(vectors), dtype=np.int32),
                "vec_ids": to_list(vec_ids, np.bincount(node_ids)),
                "vector": to_lists(vectors),
                "degree": np.full(len(vectors), degree, np.int32),
                "neighbours": _flatten_layers(
                    Graph.build(vectors, degree, beam, rng).layers
                ),
            }
        )

    with scratch_space(embeddings.sparkSession) as persist_result:
        sharded = _partition_vectors(
            _prepare_vectors(embeddings, "vec_id"), shard_size, "shard"
        )
        repartitioned = sharded.repartition(
            get_shuffle_partitions(sharded.sparkSession), "dimension", "shard"
        )
        return persist_result(
            repartitioned.groupBy("dimension", "shard").applyInArrow(
                build_shard, _NODES_SCHEMA
            )
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 200,
    skip_own_id: bool = False,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours for each `query_id` and `embedding`.

    Each pair of query block and shard is searched in one task, and the per-shard top k results are
    then merged. A wider `beam` improves recall. Returns `query_id`, `rank` (1-based, ties broken by
    the smaller id), `vec_id` and `score`, the inner product in double precision. Queries are
    deduplicated by id and vector, so an id with two different vectors gets two result lists.
    """
    if k < 1:
        raise SetupError("k must be at least 1")

    def search_block(nodes: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            nodes.sort_by("node"), block, k, max(beam, 2 * k + 1), skip_own_id
        )

    with scratch_space(index.sparkSession) as persist_result:
        query_blocks = store(
            _partition_vectors(
                _prepare_vectors(queries, "query_id"), _QUERY_BLOCK, "block"
            )
        )
        keyed_queries = query_blocks.withColumn("key", F.xxhash64("vector"))
        nodes = _replicate_and_group(index, query_blocks, "block")
        matches = nodes.cogroup(
            _replicate_and_group(keyed_queries, index, "shard")
        ).applyInArrow(search_block, _MATCHES_SCHEMA)
        top_matches = top_n_per_group(
            matches, ["query_id", "query_key"], [F.desc("score"), "vec_id"], k
        )
        return persist_result(
            top_matches.select(
                "query_id", F.col("position").alias("rank"), "vec_id", "score"
            )
        )


def _prepare_vectors(df: DataFrame, id_column: str) -> DataFrame:
    def is_finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))

    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", is_finite) & F.exists("vector", lambda x: x != 0)
    distinct_vectors = vectors.filter(F.col("id").isNotNull() & is_valid).distinct()
    return store(distinct_vectors.withColumn("dimension", F.size("vector")))


def _partition_vectors(vectors: DataFrame, size: int, part: str) -> DataFrame:
    """Hash each dimension's vectors into partitions of about `size` rows, numbered in `part`."""
    partition_counts = store(
        vectors.groupBy("dimension").agg(F.ceil(F.count("*") / size).alias("parts"))
    )
    partition_id = F.pmod(F.xxhash64("id", "vector"), "parts").alias(part)
    return lookup_join(vectors, partition_counts, "dimension").select(
        *vectors.columns, partition_id
    )


def _replicate_and_group(df: DataFrame, other: DataFrame, part: str):
    """Replicate rows for each `part` in `other`, then group by dimension, shard and block."""
    max_partition_ids = store(other.groupBy("dimension").agg(F.max(part).alias("last")))
    replicated = lookup_join(df, max_partition_ids, "dimension").select(
        *df.columns, F.explode(F.sequence(F.lit(0), "last")).alias(part)
    )
    group_keys = ("dimension", "shard", "block")
    return replicated.repartition(
        get_shuffle_partitions(df.sparkSession), *group_keys
    ).groupBy(*group_keys)


def _flatten_layers(layers: list[np.ndarray]) -> pa.Array:
    """Concatenate each node's neighbour slots across its layers, lowest layer first."""
    node_ids = np.concatenate(
        [np.repeat(np.arange(len(layer)), layer.shape[1]) for layer in layers]
    )
    slots = np.concatenate([layer.ravel() for layer in layers])
    return to_list(slots[np.argsort(node_ids, kind="stable")], np.bincount(node_ids))


def _unflatten_layers(nodes: pa.Table) -> list[np.ndarray]:
    neighbours = nodes["neighbours"].combine_chunks()
    degree = nodes["degree"][0].as_py()
    slots = neighbours.flatten().to_numpy()
    lengths = neighbours.value_lengths().to_numpy()
    layers = []
    layer_offset = 0
    width = 2 * degree + 1
    while layer_offset < lengths[0]:
        starts = run_offsets(lengths)[:-1][lengths > layer_offset] + layer_offset
        layers.append(slots[starts[:, None] + np.arange(width)])
        layer_offset, width = layer_offset + width, degree
    return layers


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, beam: int, skip_own_id: bool
) -> pa.Table:
    """Search the graph, rescore the candidates exactly, and return the top k matches per query."""
    vectors = to_matrix(nodes["vector"])
    queries = to_matrix(block["vector"])
    candidates = Graph(scale_vectors(vectors), _unflatten_layers(nodes)).search(
        queries, beam
    )[:, : 2 * k + 1]
    query_idx = np.nonzero(candidates != EMPTY)[0]
    node_idx = candidates[candidates != EMPTY]
    # Sum in a fixed order so that identical vectors get identical scores in every shard.
    scores = sum(
        queries[query_idx, dim] * vectors[node_idx, dim]
        for dim in range(vectors.shape[1])
    )

    node_vec_ids = nodes["vec_ids"].combine_chunks()
    id_counts = node_vec_ids.value_lengths().to_numpy()
    capped_counts = np.minimum(id_counts[node_idx], k + 1)
    hit_idx = run_indices(capped_counts)
    vec_ids = node_vec_ids.flatten().to_numpy()[
        run_offsets(id_counts)[node_idx[hit_idx]] + places(capped_counts)
    ]
    if skip_own_id:
        is_other_id = vec_ids != block["id"].to_numpy()[query_idx[hit_idx]]
        hit_idx = hit_idx[is_other_id]
        vec_ids = vec_ids[is_other_id]

    sort_order = np.lexsort((vec_ids, -scores[hit_idx], query_idx[hit_idx]))
    top_k = sort_order[places(np.bincount(query_idx[hit_idx])) < k]
    query_keys = block.select(["id", "key"]).take(query_idx[hit_idx[top_k]])
    columns = [*query_keys.columns, vec_ids[top_k], scores[hit_idx[top_k]]]
    return pa.table(columns, names=["query_id", "query_key", "vec_id", "score"])
