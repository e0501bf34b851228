"""Shared streaming utilities for reading feeds, deduplicating records and running queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dinescope.schema import DELIVERIES, Table
from dinescope.session import is_local_mode
from dinescope.sources.deliveries import has_delivery_log, stream_files
from dinescope.sources.files import require_input
from dinescope.sources.keyed_table import REMOVED, KeyedTable
from dinescope.sources.scratch import staged
from dinescope.sources.tables import table_path

BatchWriter = Callable[[DataFrame, int], None]

# Process backlogs in micro-batches of this size, so a failure loses at most one batch of work.
MAX_BATCH_BYTES = 64 * 2**30

# Without a watermark, state outgrows the heap, so default to RocksDB to keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table as a stream of the Parquet files that are added to it."""
    path = table_path(folder, table.name)
    require_input(spark, path, f"table {table.name}")
    return (
        _create_stream_reader(spark)
        .schema(table.schema)
        .parquet(path, recursiveFileLookup=True)
    )


def read_delivery_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's delivery log, falling back to its `.csv` files if there is no log."""
    if has_delivery_log(spark, folder):
        return read_feed(spark, folder, DELIVERIES)
    return stream_files(spark, _create_stream_reader(spark), folder)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how far apart the duplicates arrive.

    Streaming deduplication has no partial aggregation before the shuffle, so a hot key would
    overload one task. To limit skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def write_micro_batches(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output: str,
    name: str,
    every: str | None = None,
) -> None:
    """Call `write_batch` with the new rows and batch ID of each micro-batch.

    On restart, Spark replays the last batch with the same ID, so `write_batch` must be idempotent.
    """

    def write_staged_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators exactly once, even if `write_batch` writes several
        # tables. It also moves the data out of the streaming session, where AQE is disabled.
        with staged(batch_df, stream_df.sparkSession) as staged_df:
            write_batch(staged_df, batch_id)

    _run_query(
        stream_df, write_staged_batch, "append", checkpoint_path(output, name), every
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    output: str,
    name: str,
    key: list[str],
    every: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and return the table's contents."""
    table = KeyedTable(aggregate_df.sparkSession, output, name, key)
    table.create_empty(aggregate_df.drop(REMOVED).schema)

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if not table.apply(changes_df, version=batch_id + 1):
            # A replayed batch must still be evaluated so that Spark can commit its state.
            changes_df.count()

    _run_query(
        aggregate_df, upsert_batch, "update", checkpoint_path(output, name), every
    )
    return table.read()


def checkpoint_path(output: str, name: str) -> str:
    """Return the checkpoint location for a stream's offsets and state."""
    return f"{output}/_progress/{name}"


def _run_query(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    mode: str,
    checkpoint_dir: str,
    every: str | None,
) -> None:
    """Run a query until all available data is processed or, if `every` is set, until stopped."""
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _default_state_settings(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores new files with timestamps over a week older than the latest file.
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
    )


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings while a query starts."""
    settings = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition has its own state store, and the default 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
