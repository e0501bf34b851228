"""A versioned Parquet table with upserts and deletes by key, stored in `<name>.versions`."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinescope.operators.joins import lookup_join
from dinescope.operators.ordering import top_n_per_group
from dinescope.sources.files import (
    exists,
    is_committed,
    list_names,
    remove_own_folder,
    require_input,
)
from dinescope.sources.tables import create_local_dataframe

REMOVED = "removed"

_VERSION_FOLDER_PATTERN = re.compile(r"(snapshot|changes)-(\d+)")


class KeyedTable:
    """A merge-on-read table that combines the latest full snapshot with subsequent changes.

    Each version is written to its own directory and becomes visible only after Spark commits it.
    An interrupted job therefore leaves the previous version active, and applying a version is
    idempotent. Most versions contain only changed rows, so write cost scales with the size of the
    changes rather than the table.

    Versions older than the latest snapshot are no longer read. Those created by this instance are
    deleted one snapshot later, giving in-flight readers time to finish. With `keep_removals`,
    tombstones are retained across snapshots so that callers can detect stale changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: list[str],
        snapshot_every: int = 20,
        keep_removals: bool = False,
    ):
        self._spark = spark
        self._path = f"{folder.rstrip('/')}/{name}.versions"
        self._key = key
        self._snapshot_every = snapshot_every
        self._keep_removals = keep_removals
        self._made: dict[str, int] = {}

    @property
    def version(self) -> int | None:
        """The latest committed version number, or None if the table does not exist yet."""
        return next((version for version, _ in self._versions_in_force()), None)

    def create(self, df: DataFrame) -> None:
        """Write `df` as version 0 unless the table exists. Duplicate and null keys are allowed."""
        if self.version is None:
            self._write(df, "snapshot", 0)

    def create_empty(self, schema: StructType) -> None:
        self.create(create_local_dataframe(self._spark, [], schema))

    def read(self) -> DataFrame:
        """Return the rows as of the latest committed version."""
        return self.read_with_removals().filter(~F.col(REMOVED)).drop(REMOVED)

    def read_with_removals(self) -> DataFrame:
        """Return the current rows plus any retained tombstones, which are flagged by `removed`."""
        require_input(self._spark, self._path, "keyed table")
        *change_paths, snapshot_path = [path for _, path in self._versions_in_force()]
        snapshot_df = self._spark.read.parquet(snapshot_path)
        if REMOVED not in snapshot_df.columns:
            snapshot_df = snapshot_df.withColumn(REMOVED, F.lit(False))
        if not change_paths:
            return snapshot_df
        changes_df = self._spark.read.parquet(*change_paths)
        if len(change_paths) > 1:
            changes_df = top_n_per_group(changes_df, self._key, [F.desc("_version")], 1)
        unchanged_df = lookup_join(
            snapshot_df, changes_df.select(self._key), self._key, "left_anti"
        )
        return changes_df.select(snapshot_df.columns).unionByName(unchanged_df)

    def apply(self, changes_df: DataFrame, version: int) -> bool:
        """Upsert changes, replacing all rows for each key or deleting them if `removed` is true.

        Returns False without evaluating the changes if the version was already applied.
        """
        active_versions = self._versions_in_force()
        (latest_version, _), (snapshot_version, _) = (
            active_versions[0],
            active_versions[-1],
        )
        if version <= latest_version:
            return False
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        self._write(
            changes_df.withColumn("_version", F.lit(version)), "changes", version
        )
        if len(active_versions) >= self._snapshot_every:
            snapshot_df = (
                self.read_with_removals() if self._keep_removals else self.read()
            )
            self._write(snapshot_df, "snapshot", version)
            self._remove_own_versions(before=snapshot_version)
        return True

    def _versions_in_force(self) -> list[tuple[int, str]]:
        """Return committed (version, path) pairs, from the newest back to the latest snapshot."""
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, list_names(self._spark, self._path)
        )
        active_versions = []
        for version, kind in sorted(
            ((int(m[2]), m[1]) for m in matches if m), reverse=True
        ):
            path = f"{self._path}/{kind}-{version}"
            if is_committed(self._spark, path):
                active_versions.append((version, path))
                if kind == "snapshot":
                    break
        return active_versions

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        path = f"{self._path}/{kind}-{version}"
        if not exists(self._spark, path):
            self._made[path] = version
        df.write.mode("overwrite").parquet(path)

    def _remove_own_versions(self, before: int) -> None:
        for path in [path for path, version in self._made.items() if version < before]:
            remove_own_folder(self._spark, path)
            del self._made[path]
