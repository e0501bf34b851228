"""Simulate a job crashing during a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrameWriter


class Stopped(Exception):
    pass


@contextmanager
def stop_while_writing(path_part: str, committed: bool = False) -> Iterator[None]:
    """Raise Stopped after a Parquet write to a path containing `path_part`.

    Data files are left in place. The _SUCCESS marker is removed unless `committed` is true.
    """
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if path_part in path:
            if not committed:
                (Path(path) / "_SUCCESS").unlink()
            raise Stopped(path)

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail):
        yield
