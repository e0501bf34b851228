"""Incremental loading of a feed in numbered batches, reusing existing dimension members."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinescope.operators.joins import union_all
from dinescope.schema import DIMENSIONS, STAR_TABLES
from dinescope.session import run_in_parallel
from dinescope.sources.scratch import materialize, scratch_space
from dinescope.sources.tables import (
    append_batch,
    list_batches,
    merge_batches,
    read_appended,
)
from dinescope.warehouse.loading import QUARANTINE_TABLE, append_facts, append_members
from dinescope.warehouse.members import (
    dimension_rows,
    get_max_ids,
    incoming_members,
    prune_dimensions,
    get_stored_members,
    find_new_members,
    with_member_ids,
)
from dinescope.warehouse.screening import get_accepted_rows, violations
from dinescope.warehouse.star import Star

# Compact this many same-sized directories into one, so the directory count grows logarithmically.
MERGE_EVERY = 8

_HIGH_WATER_MARKS_TABLE = "highest_member_ids"
_HIGH_WATER_MARKS_SCHEMA = "number bigint, dimension string, member_id bigint"
_TABLES = (
    *(table.name for table in STAR_TABLES),
    QUARANTINE_TABLE,
    _HIGH_WATER_MARKS_TABLE,
)


class FeedLoader:
    """Appends batches of validated listings, using `id_column` as the fact table's primary key.

    Each batch reads every dimension once and records id high-water marks for the next batch.
    Directories written by this instance are compacted periodically; those of earlier runs are not.
    """

    def __init__(self, spark: SparkSession, folder: str, id_column: str):
        self._spark = spark
        self._folder = folder
        self._id_column = id_column
        self._foreign = {
            batch for table in _TABLES for batch in list_batches(spark, folder, table)
        }
        self._own: list[range] = []

    def load(self, validated: DataFrame, number: int) -> None:
        """Load a batch idempotently. All earlier batches must be complete.

        The input is read several times, so it should be materialized.
        """
        if any(number in loaded_range for loaded_range in self._own):
            return
        self._merge_directories()
        folder = self._folder
        batch = _batch_name(range(number, number + 1))
        existing_star = Star.read(self._spark, folder, without_batch=batch)
        accepted = get_accepted_rows(validated, self._id_column)
        with scratch_space(self._spark):
            existing_members, max_ids, _ = run_in_parallel(
                self._spark,
                [
                    partial(
                        materialize,
                        get_stored_members(prune_dimensions(accepted, existing_star)),
                    ),
                    partial(self._highest_ids, existing_star, number),
                    partial(
                        append_batch,
                        violations(validated),
                        folder,
                        QUARANTINE_TABLE,
                        batch,
                    ),
                ],
            )
            existing_dims = Star(partial(dimension_rows, existing_members))
            new_members = with_member_ids(
                find_new_members(incoming_members(accepted), existing_dims), max_ids
            )
            new_dims = append_members(new_members, folder, batch)
            batch_dims = Star(
                lambda dimension: existing_dims[dimension].unionByName(
                    new_dims[dimension]
                )
            )
            write_facts = partial(
                append_facts,
                accepted,
                F.col(self._id_column),
                batch_dims,
                folder,
                batch,
            )
            write_marks = partial(
                append_batch,
                _compute_high_water_marks(new_dims, max_ids, number),
                folder,
                _HIGH_WATER_MARKS_TABLE,
                batch,
            )
            run_in_parallel(self._spark, [write_facts, write_marks])
        if batch not in self._foreign:
            self._own.append(range(number, number + 1))

    def _highest_ids(self, existing_star: Star, number: int) -> dict[str, int]:
        schema = StructType.fromDDL(_HIGH_WATER_MARKS_SCHEMA)
        high_water_marks = read_appended(
            self._spark, self._folder, _HIGH_WATER_MARKS_TABLE, schema
        )
        previous_marks = high_water_marks.filter(F.col("number") == number - 1).drop(
            "number"
        )
        return dict(previous_marks.collect()) or get_max_ids(existing_star)

    def _merge_directories(self) -> None:
        ranges = self._own
        while len(ranges) >= MERGE_EVERY and len(ranges[-MERGE_EVERY]) == len(
            ranges[-1]
        ):
            source_ranges = ranges[-MERGE_EVERY:]
            merged_range = range(ranges[-MERGE_EVERY].start, ranges[-1].stop)
            merge = partial(merge_batches, self._spark, self._folder)
            batch_names = [*map(_batch_name, source_ranges)], _batch_name(merged_range)
            run_in_parallel(
                self._spark, [partial(merge, table, *batch_names) for table in _TABLES]
            )
            ranges[-MERGE_EVERY:] = [merged_range]


def _batch_name(numbers: range) -> str:
    return f"feed-{numbers[0]}" + (f"-to-{numbers[-1]}" if len(numbers) > 1 else "")


def _compute_high_water_marks(
    new_dims: Star, before: dict[str, int], number: int
) -> DataFrame:
    """Return each dimension's maximum id after the new members are inserted."""
    return union_all(
        new_dims[d].selectExpr(
            f"{number}L AS number",
            f"'{d.name}' AS dimension",
            f"coalesce(max({d.key}), {before[d.name]}L) AS member_id",
        )
        for d in DIMENSIONS
    )
