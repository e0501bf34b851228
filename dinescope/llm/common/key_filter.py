"""Fixed-size bitsets aggregated with Spark, and a Bloom filter built on them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.llm.common.steps import shuffle_cleanup

# Each key sets three bits of one 64-bit word, selected by the key's 6-bit fields at these offsets.
_HASH_BIT_SHIFTS = (58, 52, 46)


def build_bitset(
    df: DataFrame, word_index: Column, bitmask: Column, num_words: int
) -> np.ndarray:
    """Build an array of 64-bit words by ORing each row's `bitmask` in at its `word_index`."""
    with shuffle_cleanup(df.sparkSession):
        word_masks = (
            df.groupBy(word_index.alias("word"))
            .agg(F.bit_or(bitmask).alias("bits"))
            .toArrow()
        )
    bitset = np.zeros(num_words, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitset


def build_bloom_filter(
    df: DataFrame, key: Column, num_words: int = 1 << 20
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over the 64-bit hashes in `key` and return a membership test for tasks.

    Use it to drop non-matching rows before a join's shuffle. The broadcast is 8 x `num_words` bytes
    regardless of the number of keys. Very many keys raise the false positive rate, which costs time
    but does not affect results.
    """
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _HASH_BIT_SHIFTS
    )
    keys = df.select(key.alias("key"))
    bitset = build_bitset(
        keys, F.pmod("key", F.lit(num_words)), F.expr(bitmask_sql), num_words
    )
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        bits = broadcast_bitset.value[keys % num_words]
        return np.all(
            [bits >> (keys >> shift & 63) & 1 for shift in _HASH_BIT_SHIFTS], axis=0
        )

    return might_contain


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep rows whose `on` value is in `keys_df`, plus false positives, without shuffling `df`."""
    key = F.xxhash64(on)
    might_contain = build_bloom_filter(keys_df, key)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(might_contain(batch["_key"].to_numpy())).drop_columns(
                "_key"
            )

    return df.withColumn("_key", key).mapInArrow(filter_batches, df.schema)
