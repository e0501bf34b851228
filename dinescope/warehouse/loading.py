"""Full and append loads of cleaned listings into the warehouse."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.errors import ConstraintError, SetupError
from dinescope.schema import DIMENSIONS, FACT, STAR_TABLES
from dinescope.session import run_in_parallel
from dinescope.sources.scratch import staged
from dinescope.sources.tables import append_batch, list_batches, has_batch, replacing
from dinescope.warehouse.members import (
    dimension_rows,
    get_max_ids,
    incoming_members,
    with_surrogate_keys,
    with_member_ids,
)
from dinescope.warehouse.screening import (
    get_accepted_rows,
    filter_with_location,
    get_rejected_rows,
    validate_listings,
    violations,
)
from dinescope.warehouse.star import Star
from dinescope.warehouse.storage import append_star

QUARANTINE_TABLE = "rejected_listings"

_FIRST_BATCH = "initial"


def replace_load(cleaned: DataFrame, folder: str, strict: bool = False) -> Star:
    """Replace the warehouse with a full load of the listings. Safe to rerun, even if interrupted.

    The load is written to a staging location, and reports read the previous warehouse until it
    completes. Invalid rows go to the quarantine table, or fail the load if `strict` is set.
    """
    spark = cleaned.sparkSession
    with _validated_listings(cleaned, strict) as validated, replacing(
        spark, folder
    ) as staging_folder:
        _load_batch(validated, staging_folder, _FIRST_BATCH, highest={})
    return Star.read(spark, folder)


def append_load(
    cleaned: DataFrame, folder: str, batch: str | None = None, strict: bool = False
) -> str:
    """Append the listings, creating new dimension members even for existing natural keys.

    Returns the batch name: `batch` if given, otherwise a digest of the listings. Reusing a name
    resumes that load if it was interrupted and is otherwise a no-op. While a load is incomplete,
    all others are rejected. Loads into the same warehouse must not run concurrently.
    """
    spark = cleaned.sparkSession
    with _validated_listings(cleaned, strict) as validated:
        batch = batch or f"scrape-{_compute_digest(validated)}"
        if incomplete_loads := sorted(_find_incomplete_loads(spark, folder) - {batch}):
            raise SetupError(
                f"load {incomplete_loads[0]} into {folder} was cut short; rerun it first"
            )
        existing_star = Star.read(spark, folder, without_batch=batch)
        _load_batch(validated, folder, batch, get_max_ids(existing_star, STAR_TABLES))
    return batch


def append_members(members: DataFrame, folder: str, batch: str) -> Star:
    """Append members with assigned ids to their dimension tables and return the written rows."""
    dimensions = Star(partial(dimension_rows, members))
    return append_star(dimensions, folder, batch, DIMENSIONS)


def append_facts(
    rows: DataFrame, ids: Column, dimensions: Star, folder: str, batch: str
) -> None:
    """Append the facts. Foreign keys come from members already written, so none are orphaned."""
    facts = with_surrogate_keys(filter_with_location(rows), dimensions).withColumn(
        FACT.key, ids
    )
    append_batch(facts.to(FACT.schema), folder, FACT.name, batch)


def _load_batch(
    validated: DataFrame, folder: str, batch: str, highest: dict[str, int]
) -> None:
    """Load one batch, writing quarantined rows first and facts last."""
    accepted = get_accepted_rows(validated)
    assign_ids = partial(with_member_ids, incoming_members(accepted), highest)
    write_quarantine = partial(
        append_batch, violations(validated), folder, QUARANTINE_TABLE, batch
    )
    new_members, _ = run_in_parallel(
        validated.sparkSession, [assign_ids, write_quarantine]
    )
    dimensions = append_members(new_members, folder, batch)
    append_facts(
        accepted,
        _generate_unique_ids(above=highest.get(FACT.name, 0)),
        dimensions,
        folder,
        batch,
    )


def _find_incomplete_loads(spark: SparkSession, folder: str) -> set[str]:
    started_batches = list_batches(spark, folder, QUARANTINE_TABLE)
    return {
        batch
        for batch in started_batches
        if not has_batch(spark, folder, FACT.name, batch)
    }


def _compute_digest(rows: DataFrame) -> str:
    """Return a short content hash that is independent of row order and source files."""
    hash_sum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)"))
    return rows.agg(F.hex(F.xxhash64(hash_sum, F.count("*")))).first()[0]


@contextmanager
def _validated_listings(cleaned: DataFrame, strict: bool) -> Iterator[DataFrame]:
    """Stage the validated listings, so cleaning and validation run once for all target tables."""
    with staged(validate_listings(cleaned)) as validated:
        if strict:
            _require_no_rejects(validated)
        yield validated


def _require_no_rejects(validated: DataFrame) -> None:
    counts = (
        violations(get_rejected_rows(validated))
        .groupBy("rule")
        .count()
        .orderBy("rule")
        .collect()
    )
    if counts:
        details = ", ".join(f"{rule} ({row_count} rows)" for rule, row_count in counts)
        raise ConstraintError(
            f"nothing was loaded, because listings break these rules: {details}"
        )


def _generate_unique_ids(above: int) -> Column:
    """Generate ids greater than `above`. Each task uses its own range, which avoids a shuffle."""
    return F.monotonically_increasing_id() + (above + 1)
