"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from dinescope.errors import SetupError
from dinescope.session import is_local_mode
from dinescope.sources.files import remove_own_folder

SCRATCH_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders to delete when the innermost active `scratch_space` exits.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SCRATCH_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise SetupError(
                f"set {SCRATCH_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="dinescope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/dinescope-{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (cleanup_paths := _made.get()) is not None:
        cleanup_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def materialize(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame to Parquet so later steps get size statistics and column pruning."""
    spark = frame.sparkSession
    return _materialize_to_parquet(
        frame, _allocate_step_folder(spark, _made.get()), spark, options
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track data materialized or checkpointed within the context and delete it on exit.

    Yields a function that materializes a result in the enclosing scope so it survives cleanup.
    """
    outer_paths, cleanup_paths = _made.get(), []
    token = _made.set(cleanup_paths)
    try:
        yield lambda df: _materialize_to_parquet(
            df, _allocate_step_folder(spark, outer_paths), spark
        )
    finally:
        _made.reset(token)
        for folder in cleanup_paths:
            remove_own_folder(spark, folder)


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in `scratch_space`. Its result must read only its inputs and persisted outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **options) -> DataFrame:
        with scratch_space(spark):
            return job(spark, *args, **options)

    return wrapper


@contextmanager
def staged(frame: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize a DataFrame to a staging folder that is deleted when the context exits.

    The data is read back in the `reader` session, which defaults to the DataFrame's session.
    """
    folder = new_scratch_path(frame.sparkSession, "stage")
    try:
        yield _materialize_to_parquet(frame, folder, reader or frame.sparkSession)
    finally:
        remove_own_folder(frame.sparkSession, folder)


def _allocate_step_folder(spark: SparkSession, cleanup_paths: list[str] | None) -> str:
    folder = new_scratch_path(spark, "step")
    if cleanup_paths is not None:
        cleanup_paths.append(folder)
    return folder


def _materialize_to_parquet(
    frame: DataFrame,
    folder: str,
    reader: SparkSession,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    frame.write.options(**(options or {})).parquet(folder)
    return reader.read.schema(frame.schema).parquet(folder)
