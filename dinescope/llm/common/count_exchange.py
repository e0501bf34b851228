"""Corpus-wide n-gram counts, joined back to every occurrence of each n-gram.

The corpus is stored in blocks of about a million tokens. For each order, a block sends its distinct
n-grams and local counts to the shards that own those keys. Each shard sums the counts and returns
only the totals, in request order. Aggregation and lookup therefore share one shuffle, no n-gram
table is written, and frequent n-grams cause no skew: each costs at most one entry per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.llm.common.steps import get_shuffle_partitions, store
from dinescope.llm.kernels.hashing import ngram_keys, token_keys
from dinescope.llm.kernels.runs import (
    decode_varints,
    encode_varints,
    from_binary,
    sum_runs,
    text_slices,
    to_binary,
)
from dinescope.operators.joins import union_all

# Document roles. DELETED documents are counted too, and also receive the RETAINED-only counts.
RETAINED, DELETED, UNCOUNTED = range(3)

BLOCK_TOKENS = 1 << 20
_SHARD_KEYS = 1 << 20

_BLOCKS_SCHEMA = (
    "block bigint, role bigint, documents bigint, tokens bigint,"
    " doc_ids array<bigint>, lengths binary, vocabulary binary, word_ids binary"
)
_REQUESTS_SCHEMA = "shard bigint, block bigint, role bigint, keys binary, counts binary"
_RESPONSES_SCHEMA = "shard bigint, block bigint, role bigint, types bigint, counts binary, retained binary"


@dataclass
class Block:
    """A batch of documents with the same role, represented by their token hashes."""

    role: int
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        vocabulary = from_binary(row["vocabulary"], np.uint64)[0]
        lengths = _decode_varint_column(row["lengths"])
        tokens = vocabulary[_decode_varint_column(row["word_ids"])]
        return cls(row["role"][0].as_py(), row["doc_ids"][0].values, lengths, tokens)

    @classmethod
    def joined(cls, parts: list["Block"]) -> "Block":
        return cls(
            parts[0].role,
            pa.concat_arrays([part.doc_ids for part in parts]),
            np.concatenate([part.lengths for part in parts]),
            np.concatenate([part.tokens for part in parts]),
        )

    def to_row(self, number: int) -> pa.RecordBatch:
        """Serialize the block, encoding words by frequency rank so common ones take one byte."""
        vocabulary, word_ids, counts = np.unique(
            self.tokens, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts, kind="stable")
        return pa.record_batch(
            {
                "block": [number],
                "role": [self.role],
                "documents": [len(self.lengths)],
                "tokens": [len(self.tokens)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(self.doc_ids)], self.doc_ids
                ),
                "lengths": [encode_varints(self.lengths)[0].tobytes()],
                "vocabulary": [vocabulary[frequency_order].tobytes()],
                "word_ids": [
                    encode_varints(np.argsort(frequency_order)[word_ids])[0].tobytes()
                ],
            }
        )

    def counts(self, responses: pa.Table, column: str, order: int) -> list[np.ndarray]:
        """Return, per order, the `counts` or `retained` count of the n-gram ending at each token."""
        sorted_responses = responses.sort_by(
            [("order", "ascending"), ("shard", "ascending")]
        )
        remaining_counts = _decode_varint_column(sorted_responses[column])
        counts_by_order = []
        for keys in ngram_keys(self.tokens, self.lengths, order):
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            counts_by_order.append(remaining_counts[inverse])
            remaining_counts = remaining_counts[len(unique_keys) :]
        return counts_by_order


def build_token_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize rows of `doc_id`, `role` and `text`, and materialize them as blocks."""

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        pending: dict[int, list[Block]] = {}
        for batch in text_slices(batches):
            roles = batch["role"].to_numpy()
            for role in np.unique(roles).tolist():
                rows = batch.filter(roles == role)
                tokens, lengths = token_keys(rows["text"])
                pending.setdefault(role, []).append(
                    Block(role, rows["doc_id"], lengths, tokens)
                )
                if sum(len(part.tokens) for part in pending[role]) >= BLOCK_TOKENS:
                    yield Block.joined(pending.pop(role))
        yield from map(Block.joined, pending.values())

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            yield block.to_row(block_id)

    return store(docs.mapInArrow(serialize_blocks, _BLOCKS_SCHEMA))


def exchange_counts(blocks: DataFrame, order: int, tokens: int) -> DataFrame:
    """Return the count responses for orders 1 to `order`. `tokens` is the total in `blocks`.

    Summing `types` over an order gives its number of distinct counted n-grams. Orders run
    sequentially, so only one order's requests are on disk at a time.
    """
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    num_shards = num_partitions * max(1, -(-tokens // (num_partitions * _SHARD_KEYS)))

    def count_ngrams(n: int) -> DataFrame:
        requests = _build_count_requests(blocks, n, num_shards)
        assigned_requests = requests.withColumn(
            "task", (F.col("shard") % num_partitions).cast("int")
        )
        by_shard = assigned_requests.repartitionById(num_partitions, "task").groupBy(
            "task", "shard"
        )
        return store(
            by_shard.applyInArrow(_build_count_responses, _RESPONSES_SCHEMA)
        ).withColumn("order", F.lit(n))

    return union_all(count_ngrams(n) for n in range(1, order + 1))


def _build_count_requests(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Build one request per block and shard. Keys are range-partitioned, preserving their order."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = Block.from_row(row)
            *_, keys = ngram_keys(block.tokens, block.lengths, order)
            keys, counts = np.unique(keys, return_counts=True)
            shard_ids, sizes = np.unique(
                (keys >> 32) * num_shards >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids.astype(np.int64),
                    "block": pa.repeat(row["block"][0], len(sizes)),
                    "role": pa.repeat(row["role"][0], len(sizes)),
                    "keys": to_binary(keys, sizes),
                    "counts": _encode_varint_column(counts, sizes),
                }
            )

    return blocks.mapInArrow(generate_requests, _REQUESTS_SCHEMA)


def _build_count_responses(questions: pa.Table) -> pa.Table:
    keys, sizes = from_binary(questions["keys"], np.uint64)
    counts = _decode_varint_column(questions["counts"])
    roles = questions["role"].to_numpy()
    key_roles = np.repeat(roles.astype(np.int8), sizes)
    ngram_ids = np.unique(keys, return_inverse=True)[1]
    total_counts = np.bincount(ngram_ids, counts * (key_roles != UNCOUNTED)).astype(
        np.int64
    )
    retained_counts = np.bincount(ngram_ids, counts * (key_roles == RETAINED)).astype(
        np.int64
    )
    return pa.table(
        {
            **{name: questions[name] for name in ("shard", "block", "role")},
            "types": np.count_nonzero(total_counts) * (np.arange(len(sizes)) == 0),
            "counts": _encode_varint_column(total_counts[ngram_ids], sizes),
            "retained": _encode_varint_column(
                retained_counts[ngram_ids[key_roles == DELETED]],
                sizes * (roles == DELETED),
            ),
        }
    )


def _decode_varint_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return decode_varints(from_binary(column)[0])


def _encode_varint_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    data, sizes = encode_varints(values)
    return to_binary(data, sum_runs(sizes, lengths))
