"""Read and write Parquet tables. Table `x` is the file or directory `<folder>/x.parquet`.

Jobs write only the tables they own and leave the rest of the output folder unchanged.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinescope.errors import SetupError
from dinescope.schema import Table
from dinescope.session import run_in_parallel
from dinescope.sources.files import (
    exists,
    is_committed,
    list_names,
    glob_paths,
    publish_folder,
    remove_own_folder,
    require_input,
)

log = logging.getLogger(__name__)

_FEED_BATCH_PATTERN = re.compile(r"batch=feed-(\d+)(?:-to-(\d+))?")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str,
    table: Table | str,
    without_batch: str | None = None,
) -> DataFrame:
    """Read a table and its appended batches, optionally excluding `without_batch`.

    A `Table` is read with its declared schema; for a plain name, the schema is inferred.
    """
    name = table if isinstance(table, str) else table.name
    reader = spark.read if isinstance(table, str) else spark.read.schema(table.schema)
    df = reader.parquet(
        *_resolve_active_paths(spark, folder, name), recursiveFileLookup=True
    )
    return df if without_batch is None else df.where(~in_batch(name, without_batch))


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether `read_table` would find the table, even after an interrupted table swap."""
    return bool(
        glob_paths(spark, folder, f"{{{name}.parquet,_incoming-*/{name}.parquet}}")
    )


def in_batch(name: str, batch: str) -> Column:
    """Return a file-level predicate matching one appended batch. Apply it directly to a scan."""
    return F.col("_metadata.file_path").contains(f"/{name}.parquet/batch={batch}/")


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files."""
    return _write(rows, table_path(folder, name))


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite several tables in parallel and return the stored tables by name."""
    return _write_in_parallel(
        tables, lambda name, rows: write_table(rows, folder, name)
    )


def append_batches(
    tables: Mapping[str, DataFrame], folder: str, batch: str
) -> dict[str, DataFrame]:
    """Append one batch to each table in parallel and return the stored batches by table name."""
    return _write_in_parallel(
        tables, lambda name, rows: append_batch(rows, folder, name, batch)
    )


def append_batch(rows: DataFrame, folder: str, name: str, batch: str) -> DataFrame:
    """Idempotently append a batch to a table and return the stored batch.

    Each batch has its own directory. Committed batches are kept and partial writes are
    overwritten, so a load or stream can restart without duplicating rows.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", batch):
        raise SetupError(
            f"a batch name may hold letters, digits, '-' and '_', not {batch!r}"
        )
    path = _batch_path(folder, name, batch)
    if is_committed(rows.sparkSession, path):
        log.info("%s is already stored", path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    return _write(rows, path)


def has_batch(spark: SparkSession, folder: str, name: str, batch: str) -> bool:
    """Return whether a batch has been committed to a table."""
    return is_committed(spark, _batch_path(folder, name, batch))


def read_appended(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table of appended batches, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, table_path(folder, name)):
        return create_local_dataframe(spark, [], schema)
    paths = _resolve_active_paths(spark, folder, name)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def list_batches(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the names of a table's batches, including uncommitted ones."""
    paths = glob_paths(spark, table_path(folder, name), "batch=*")
    return [path.rpartition("batch=")[2] for path in paths]


def merge_batches(
    spark: SparkSession, folder: str, name: str, batches: Sequence[str], merged: str
) -> None:
    """Compact numbered batches the caller appended in this run into one batch for their range.

    Readers skip batches covered by a compacted range, so an interruption cannot duplicate rows.
    """
    batch_paths = [_batch_path(folder, name, batch) for batch in batches]
    with _staging_folder(spark, folder) as staging_path:
        spark.read.parquet(*batch_paths, recursiveFileLookup=True).hint(
            "rebalance"
        ).write.parquet(staging_path)
        publish_folder(spark, staging_path, _batch_path(folder, name, merged))
    for path in batch_paths:
        remove_own_folder(spark, path)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose tables replace those of the same name in `folder` on success.

    A single rename commits the swap for all tables; until then, readers see the previous ones.
    Replaced tables are archived under `_replaced` rather than deleted.
    """
    incoming_path = f"{folder.rstrip('/')}/_incoming-{uuid.uuid4().hex}"
    finish_replacement(spark, folder)
    with _staging_folder(spark, folder) as staging_path:
        yield staging_path
        publish_folder(spark, staging_path, incoming_path)
    finish_replacement(spark, folder)
    remove_own_folder(spark, incoming_path)


def finish_replacement(spark: SparkSession, folder: str) -> None:
    """Move the tables of a committed swap to their final paths, archiving the previous ones."""
    archive_path = f"{folder}/_replaced/{uuid.uuid4().hex}"
    for path in glob_paths(spark, folder, "_incoming-*/*.parquet"):
        table = path.rpartition("/")[2]
        if exists(spark, f"{folder}/{table}"):
            publish_folder(spark, f"{folder}/{table}", f"{archive_path}/{table}")
        publish_folder(spark, path, f"{folder}/{table}")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients, without running a job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def _staging_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that readers ignore, and delete it on exit unless it was published."""
    staging_path = f"{folder.rstrip('/')}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        remove_own_folder(spark, staging_path)


def _resolve_active_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return a table's active data paths, even after an interrupted swap or compaction."""
    path = table_path(folder, name)
    table = f"{name}.parquet"
    pattern = f"{{{table},_incoming-*/{table},{table}/batch=feed-*-to-*}}"
    candidate_paths = glob_paths(spark, folder, pattern)
    if not candidate_paths:
        require_input(spark, path, f"table {name}")
    if incoming_paths := [
        p for p in candidate_paths if p.split("/")[-2].startswith("_incoming-")
    ]:
        return incoming_paths
    entries = list_names(spark, path) if len(candidate_paths) > 1 else []
    matches = filter(None, map(_FEED_BATCH_PATTERN.fullmatch, entries))
    superseded, max_end = set(), -1
    for _, negated_end, entry in sorted(
        (int(m[1]), -int(m[2] or m[1]), m[0]) for m in matches
    ):
        if -negated_end <= max_end:
            superseded.add(entry)
        max_end = max(max_end, -negated_end)
    active_paths = [
        f"{path}/{e}" for e in entries if e not in superseded and e[0] not in "_."
    ]
    return active_paths if superseded else [path]


def _batch_path(folder: str, name: str, batch: str) -> str:
    return f"{table_path(folder, name)}/batch={batch}"


def _write_in_parallel(
    tables: Mapping[str, DataFrame], write_fn: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    results = run_in_parallel(
        spark, [partial(write_fn, name, df) for name, df in tables.items()]
    )
    return dict(zip(tables, results, strict=True))


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    log.info("wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
