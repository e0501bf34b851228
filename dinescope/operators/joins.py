"""Joins and unions."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")

# Fraction of rows sampled to detect skew, and the minimum sample count for a key to be hot.
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLES = 20

# A stream's keys can't be counted in advance, so every key gets this many salts.
_STREAM_SALT_COUNT = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether Spark sizes the rows within the session's `autoBroadcastJoinThreshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table, handling skewed join keys.

    A small lookup is broadcast. A large one uses a shuffle join, with each hot key salted in
    proportion to its share of the rows. Detecting hot keys scans the key columns; if `df` is
    expensive to compute, pass a cheaper DataFrame with the same key distribution as `spread_like`.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_ROW_PRESERVING_JOINS}, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)

    if df.isStreaming:
        df, lookup = (
            side.withColumn("_ways", F.lit(_STREAM_SALT_COUNT)) for side in (df, lookup)
        )
    elif hot_keys := _find_hot_keys(spread_like or df, join_keys):
        df, lookup = (
            _with_salt_count(side, join_keys, hot_keys) for side in (df, lookup)
        )
    else:
        return df.join(lookup, join_keys, how)
    # Salt by partition id: unlike a random salt it is stable across retries, and unlike a row
    # hash it also spreads duplicate rows.
    df = df.withColumn("_salt", F.expr("spark_partition_id() % _ways"))
    lookup = lookup.withColumn("_salt", F.expr("explode(sequence(0, _ways - 1))"))
    return (
        df.drop("_ways")
        .join(lookup.drop("_ways"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def split_off_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with non-skewed keys and rows with hot keys. Null can be a hot key.

    All rows with the same key go to the same output. Detecting hot keys scans the key column; if
    there are none, Spark optimizes away any operations on the second DataFrame.
    """
    is_hot = F.xxhash64(key).isin(
        [key_hash for key_hash, _ in _find_hot_keys(df, [key])]
    )
    return df.filter(~is_hot), df.filter(is_hot)


def _find_hot_keys(df: DataFrame, keys: list[str]) -> list[tuple[int, int]]:
    """Return (hash, salt count) for each key larger than half an average shuffle partition.

    Null keys are included. By this definition there are fewer than two hot keys per partition.
    """
    num_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = df.select(*keys).sample(_SKEW_SAMPLE_FRACTION, seed=0)
    key_counts = sampled.groupBy(F.xxhash64(*keys).alias("key")).count()
    share = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.withColumn("share", share).filter(
        (F.col("share") * num_buckets > 1) & (F.col("count") >= _MIN_HOT_KEY_SAMPLES)
    )
    return [(row.key, math.ceil(row.share * num_buckets)) for row in hot_keys.collect()]


def _with_salt_count(
    df: DataFrame, keys: list[str], hot_keys: list[tuple[int, int]]
) -> DataFrame:
    values = ", ".join(
        f"({key_hash}L, {salt_count})" for key_hash, salt_count in hot_keys
    )
    salt_counts = F.broadcast(
        df.sparkSession.sql(f"VALUES {values} AS hot(_key, _ways)")
    )
    joined = df.withColumn("_key", F.xxhash64(*keys)).join(salt_counts, "_key", "left")
    return joined.drop("_key").withColumn("_ways", F.coalesce("_ways", F.lit(1)))
