"""Packing documents into training sequences with an island-model grouping genetic algorithm.

`tokenize_and_split` splits documents into tokenized pieces, `pack_pieces` assigns the pieces to
sequences, and `assemble_sequences` concatenates their token ids. Token ids are serialized as binary
values of little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.llm.common.steps import get_shuffle_partitions, store, with_prefix_sum
from dinescope.llm.common.texts import broadcast_encoder
from dinescope.llm.kernels.grouping import Island
from dinescope.llm.kernels.runs import (
    run_indices,
    places,
    text_slices,
    to_binary,
    to_list,
)
from dinescope.sources.scratch import scratch_space

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PACKINGS_SCHEMA = "pool bigint, island int, lengths array<int>, bins array<int>, n_bins bigint, evenness bigint"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic algorithm.

    Pieces are packed in pools of at most `pool_size`. Each pool has `islands` populations of
    `population` packings. In each of the `epochs`, an island produces `births` offspring, after
    which its best packing migrates to the next island.
    """

    pool_size: int = 8192
    islands: int = 4
    population: int = 6
    epochs: int = 3
    births: int = 24
    seed: int = 0

    def __post_init__(self):
        if min(self.pool_size, self.islands, self.population, self.epochs) < 1:
            raise SetupError(
                "pool_size, islands, population and epochs must be at least 1"
            )


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of up to `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Returns `doc_id`, `piece`
    (0-based), `start` (token offset within the document), `length` and `ids`. A null or empty text
    produces one piece containing only `end_id`. Each row is split independently, even if its id is
    null or duplicated.
    """
    if capacity < 1:
        raise SetupError("capacity must be at least 1")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            token_ids, lengths = get_encoder().encode(batch["text"], end_id)
            piece_counts = -(-lengths // capacity)
            doc_idx = run_indices(piece_counts)
            piece_idx = places(piece_counts)
            end = ((lengths - 1) % capacity + 1)[doc_idx] + piece_idx * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary(token_ids, end - start),
                }
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        split_into_pieces, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack pieces into sequences of up to `capacity` tokens, adding `sequence_id` and `offset`.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length
    raises `SetupError`. Pieces are assigned to pools round-robin in length order, so all pools get
    a similar length distribution regardless of source. Only lengths are sent to the islands, and
    the other columns are shuffled once. No pool uses more sequences than best-fit decreasing would,
    and the search in a pool stops early once it reaches a lower bound.

    Other columns pass through, and existing `sequence_id` or `offset` columns are replaced. Ties
    are broken by `doc_id` and `piece`, duplicate rows are all packed, and empty input produces
    empty output.
    """
    with scratch_space(pieces.sparkSession) as persist_result:
        wrapped = pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row")
        )
        id_columns = {
            "number": F.monotonically_increasing_id(),
            "digest": F.xxhash64("row"),
        }
        indexed_rows = store(wrapped.withColumns(id_columns))
        piece_lengths = indexed_rows.select(
            "number", "row.length", "row.doc_id", "row.piece", "digest"
        )
        length = F.col("length")
        total_count, valid_count = piece_lengths.agg(
            F.count("*"), F.count_if(length.between(1, capacity))
        ).first()
        if valid_count < total_count:
            raise SetupError(
                f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
            )
        num_pools = max(1, -(-total_count // config.pool_size))

        sort_keys = [length.desc(), "doc_id", "piece", "digest"]
        items = store(with_prefix_sum(piece_lengths, F.lit(1), [], sort_keys, "item"))
        pool_lengths = items.groupBy((F.col("item") % num_pools).alias("pool")).agg(
            F.sort_array(F.collect_list(length.cast("int")), asc=False).alias("lengths")
        )
        assignments = _assign_sequence_offsets(
            _find_best_packings(pool_lengths, num_pools, capacity, config), num_pools
        )
        row_assignments = items.select("item", "number").join(assignments, "item")
        return persist_result(
            indexed_rows.join(row_assignments, "number").select(
                "row.*", "sequence_id", "offset"
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _find_best_packings(
    pool_lengths: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return the best packing for each pool.

    Each epoch takes one shuffle, which also handles migration between islands.
    """
    num_partitions = min(
        num_pools * config.islands, get_shuffle_partitions(pool_lengths.sparkSession)
    )
    packings = pool_lengths.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(config.epochs):
        repartitioned = packings.repartition(num_partitions, "pool", "island")
        packings = _run_epoch(repartitioned, capacity, config, epoch)
    best_packing = F.min(F.struct("n_bins", "evenness", "bins", "lengths")).alias(
        "best"
    )
    return (
        packings.groupBy("pool")
        .agg(best_packing)
        .select("pool", "best.bins", "best.lengths")
    )


def _run_epoch(
    packings: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    num_islands = config.islands
    population_size = config.population
    num_offspring = config.births
    seed = config.seed

    def evolve_island(key: tuple[pa.Scalar, ...], population: pa.Table) -> pa.Table:
        pool_id, island_id = (scalar.as_py() for scalar in key)
        lengths = population["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([seed, pool_id, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        flat_bins = (
            population["bins"].combine_chunks().flatten().to_numpy().astype(np.int64)
        )
        parents = sorted(flat_bins.reshape(-1, len(lengths)), key=np.ndarray.tobytes)
        survivors = island.evolve(
            parents or island.founders(population_size), population_size, num_offspring
        )

        next_packings = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [(island_id + 1) % num_islands]
        n_bins, evenness = zip(*map(island.cost, next_packings), strict=True)
        list_sizes = np.full(len(next_packings), len(lengths))
        return pa.table(
            {
                "pool": [pool_id] * len(next_packings),
                "island": np.int32(target_islands),
                "lengths": to_list(np.tile(lengths, len(next_packings)), list_sizes),
                "bins": to_list(
                    np.concatenate(next_packings).astype(np.int32), list_sizes
                ),
                "n_bins": n_bins,
                "evenness": evenness,
            }
        )

    return packings.groupBy("pool", "island").applyInArrow(
        evolve_island, _PACKINGS_SCHEMA
    )


def _assign_sequence_offsets(best_packings: DataFrame, num_pools: int) -> DataFrame:
    """Return each item's `sequence_id` and `offset`.

    Window partitions stay small because a sequence holds at most one item per token.
    """
    slots = best_packings.select(
        "pool", F.posexplode(F.arrays_zip("bins", "lengths")).alias("rank", "slot")
    )
    items = slots.select(
        (F.col("rank").cast("bigint") * num_pools + F.col("pool")).alias("item"),
        (F.col("slot.bins").cast("bigint") * num_pools + F.col("pool")).alias(
            "sequence_id"
        ),
        F.col("slot.lengths").alias("length"),
    )
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("item"))
    return items.select(
        "item", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
