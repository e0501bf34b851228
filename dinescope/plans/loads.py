"""Jobs that create a warehouse and load scrapes into it.

`source` and `zones` have the same meaning as in the scrape jobs and are read-only. `output` is the
target warehouse directory.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dinescope.analytics import market
from dinescope.listings.cleaning import (
    clean_raw_listings,
    enrich_listings,
    listing_id,
    parse_listings,
)
from dinescope.listings.profiling import build_profile
from dinescope.operators.joins import union_all
from dinescope.plans import scrape
from dinescope.plans.folders import (
    cleaned_scrape,
    write_cleaned_listings,
    resolve_warehouse_output,
)
from dinescope.schema import DIMENSIONS, STAR_TABLES
from dinescope.session import run_in_parallel
from dinescope.sources.csv_files import read_cleaned_csv
from dinescope.sources.scrape import read_listings, read_zones
from dinescope.sources.scratch import leaves_no_scratch
from dinescope.sources.tables import read_table, write_table, write_tables
from dinescope.warehouse import (
    constraints,
    loading,
    members,
    screening,
    storage,
    upserting,
)
from dinescope.warehouse.star import Star


def reset_star_schema(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replace the five tables in `output` with empty, typed tables and describe their schemas.

    Without `output` this is a dry run that resets a copy of the warehouse in `source`.
    """
    target = resolve_warehouse_output(spark, source, output)
    if output is None:
        storage.write_star(Star.read(spark, source), target)
    storage.reset_star(spark, target)
    return storage.describe_star(spark, target)


@leaves_no_scratch
def load_star_schema(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    cleaned: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Fully reload the warehouse from a scrape and return the denormalized facts.

    If `cleaned` is set, `source` is a directory of published cleaned listings. Listings that fail
    validation go to `rejected_listings`, or fail the load if `strict` is set. Row counts per table
    are written to `load_counts`. The previous load stays readable until this one completes, and
    is then archived under `_replaced`.
    """
    output = resolve_warehouse_output(spark, source, output)
    read_source = read_cleaned_csv if cleaned else partial(cleaned_scrape, zones=zones)
    star = loading.replace_load(read_source(spark, source), output, strict)
    write_table(storage.count_rows(star), output, "load_counts")
    return star.wide()


@leaves_no_scratch
def append_star_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    batch: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append a scrape to the warehouse in `output` with new ids, and return row counts.

    Tables missing from `output` are seeded from `source`. `batch` identifies the load and defaults
    to a name derived from its listings. Reusing a name only completes that load, so retries are
    idempotent. No other load is accepted until it completes.
    """
    output = resolve_warehouse_output(spark, source, output)
    cleaned_df = cleaned_scrape(spark, source, zones)
    storage.seed_star(spark, Star.read(spark, source), output)
    batch = loading.append_load(cleaned_df, output, batch, strict)
    return storage.measure_batch_growth(spark, output, batch)


@leaves_no_scratch
def refresh_warehouse_from_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    lake: str | None = None,
) -> DataFrame:
    """Run the pipeline from delivered CSV files to a validated warehouse, and return a summary.

    The stages are ingest, profile, clean, publish to `lake`, load and validate. Each overwrites its
    own tables, so an interrupted run is safe to rerun. Row counts are written to `stage_counts`.
    """
    output = resolve_warehouse_output(spark, source, output)
    lake = lake or f"{output}/lake"
    raw_df = scrape.ingest_listing_files(spark, source, output)
    # Drop the file name so that identical records are deduplicated across files.
    records_df = raw_df.drop("file_name")
    cleaned_df, _ = run_in_parallel(
        spark,
        [
            lambda: write_cleaned_listings(
                clean_raw_listings(records_df, read_zones(spark, zones or source)), lake
            ),
            lambda: write_table(build_profile(records_df), output, "raw_profile"),
        ],
    )
    star = loading.replace_load(cleaned_df, output)

    stages = [
        ("ingest", "raw_listings", raw_df),
        ("ingest", "rejected_files", read_table(spark, output, "rejected_files")),
        ("clean", "cleaned_listings", cleaned_df),
        (
            "load",
            loading.QUARANTINE_TABLE,
            read_table(spark, output, loading.QUARANTINE_TABLE),
        ),
        *(("load", table.name, star[table]) for table in STAR_TABLES),
    ]
    counts_df = union_all(
        df.selectExpr(
            f"'{stage}' AS stage",
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
        )
        for stage, table_name, df in stages
    )
    reports = {
        "stage_counts": counts_df,
        "constraint_report": constraints.check_constraints(star),
    }
    constraints.require_no_violations(
        write_tables(reports, output)["constraint_report"]
    )
    return market.neighbourhood_summary(star)


def load_rejects(
    spark: SparkSession, source: str, zones: str | None = None
) -> DataFrame:
    """Preview the cleaned listings that a load would reject, with one row per violated rule."""
    raw_df = read_listings(spark, source)
    violations_df = screening.find_scrape_violations(
        raw_df, read_zones(spark, zones or source)
    )
    return violations_df.select(listing_id(raw_df), "name", "location", "rule")


def build_dimensions(
    spark: SparkSession, source: str, zones: str | None = None
) -> DataFrame:
    """Extract the members of the four dimensions from a scrape, with 1-based ids per dimension."""
    return members.with_member_ids(_read_incoming_members(spark, source, zones))


def resolve_listing_keys(
    spark: SparkSession,
    source: str,
    zones: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Look up each cleaned listing's four dimension keys in `warehouse` (default: `source`)."""
    star = Star.read(spark, warehouse or source)
    return members.resolve_keys(cleaned_scrape(spark, source, zones), star)


@leaves_no_scratch
def upsert_dimensions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Upsert a scrape's members into the dimensions in `output`, preserving existing ids.

    New members are inserted, and existing locations have their zones updated. Dimensions missing
    from `output` are seeded from `source`. Any interrupted merge is resumed first. Each run then
    plans a new merge, unless it reuses the `batch` name of an earlier one.
    """
    output = resolve_warehouse_output(spark, source, output)
    planned_batches = upserting.list_planned_merges(spark, output)
    resumed_batches = [
        name for name in planned_batches if upserting.apply_merge(spark, output, name)
    ]
    batch = batch or f"merge-{uuid.uuid4().hex}"
    if batch not in planned_batches:
        storage.seed_star(spark, Star.read(spark, source), output, DIMENSIONS)
        upserting.plan_merge(
            _read_incoming_members(spark, source, zones), output, batch
        )
        upserting.apply_merge(spark, output, batch)
    return upserting.build_merge_report(spark, output, [*resumed_batches, batch])


def neighbourhood_change_since_load(
    spark: SparkSession,
    source: str,
    zones: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Compare a scrape with the warehouse it would replace, per neighbourhood."""
    incoming_df = screening.build_incoming_facts(cleaned_scrape(spark, source, zones))
    return market.neighbourhood_change(
        Star.read(spark, warehouse or source), incoming_df
    )


def _read_incoming_members(
    spark: SparkSession, source: str, zones: str | None
) -> DataFrame:
    # Duplicates yield the same members, so skip deduplication and avoid reading the reviews.
    listings_df = enrich_listings(
        parse_listings(read_listings(spark, source)), read_zones(spark, zones or source)
    )
    return members.incoming_members(
        screening.get_accepted_rows(screening.validate_listings(listings_df))
    )
