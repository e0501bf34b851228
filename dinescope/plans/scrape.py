"""Jobs that ingest, profile, clean, publish, audit and match scraped listings.

`source` is a folder of tables. Jobs that read raw listings also accept the path of a `.csv` or
`.parquet` scrape. In that case, jobs that assign zones require `zones`, the zone lookup path.

A malformed record in a `.csv` scrape always raises an error, whereas ingestion skips rejected
files. To fail profiling or cleaning of such an ingested scrape, pass its deliveries path as `gate`.
"""

from pyspark.sql import DataFrame, SparkSession

from dinescope.listings import audits, cleaning, cuisines, matching, profiling
from dinescope.plans.folders import cleaned_scrape, write_cleaned_listings
from dinescope.schema import RAW_LISTINGS
from dinescope.sources import csv_faults, deliveries
from dinescope.sources.csv_files import publish_cleaned_csv, read_cleaned_csv
from dinescope.sources.files import require_separate_output
from dinescope.sources.scrape import read_listings, read_zones
from dinescope.sources.scratch import leaves_no_scratch, new_scratch_path, scratch_space
from dinescope.sources.tables import write_tables


@leaves_no_scratch
def ingest_listing_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the latest version of each delivered CSV file into the typed table `raw_listings`.

    `source` contains a delivery log or the files themselves, at any depth. Unreadable files are
    listed in `rejected_files` with the reason. A rerun overwrites both tables.
    """
    output = output or new_scratch_path(spark, "ingest")
    require_separate_output(spark, source, output)
    accepted_df, rejected_df = deliveries.read_latest(spark, source)
    tables = {RAW_LISTINGS.name: accepted_df, "rejected_files": rejected_df}
    return write_tables(tables, output)[RAW_LISTINGS.name]


def file_delivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the validation status and record count of each delivered file."""
    return deliveries.audit_folder(spark, source)


def locate_malformed_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the file and line of each CSV record with too many fields or an unterminated quote.

    `source` is a CSV file, a folder of CSV files or a folder with a delivery log. Record numbers
    start at 0 (the header). Line numbers start at 1 and include empty lines and lines inside quoted
    fields. Raises an error if a file isn't valid UTF-8.
    """
    with scratch_space(spark) as persist_result:
        return persist_result(
            csv_faults.find_malformed_records(
                deliveries.read_malformed_file_blocks(spark, source)
            )
        )


def profile_raw_listings(
    spark: SparkSession, source: str, gate: str | None = None
) -> DataFrame:
    """Profile a scrape: shape, types, nulls, frequent values, locations, cuisines, duplicates.

    Fails with the file and line number if the deliveries at `gate` contain a malformed record.
    """
    _validate_deliveries(spark, gate)
    return profiling.build_profile(read_listings(spark, source))


@leaves_no_scratch
def clean_listings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    gate: str | None = None,
) -> DataFrame:
    """Clean a scrape and write it to `cleaned_listings` as Parquet and CSV.

    Also writes three data quality reports: `unmapped_locations`, `zone_distribution` and
    `cleaned_nulls`. If the deliveries at `gate` contain a malformed record, the job fails with the
    file and line number before writing any output.
    """
    _validate_deliveries(spark, gate)
    return write_cleaned_listings(
        cleaned_scrape(spark, source, zones), output or new_scratch_path(spark, "clean")
    )


@leaves_no_scratch
def publish_cleaned_listings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
) -> DataFrame:
    """Publish cleaned listings as CSV to a data lake folder and read them back as typed columns."""
    output = output or new_scratch_path(spark, "lake")
    publish_cleaned_csv(cleaned_scrape(spark, source, zones), output)
    return read_cleaned_csv(spark, output)


def cleaned_null_report(
    spark: SparkSession, source: str, zones: str | None = None
) -> DataFrame:
    """Count the nulls remaining in each column after cleaning."""
    return profiling.null_report(cleaned_scrape(spark, source, zones))


def unmapped_locations(
    spark: SparkSession, source: str, zones: str | None = None
) -> DataFrame:
    """List the locations missing from the zone lookup, most frequent first."""
    zones_df = read_zones(spark, zones or source)
    unmapped_df = cleaning.filter_default_zone(read_listings(spark, source), zones_df)
    return cleaning.unmapped_locations(
        cleaning.get_cleaned_locations(unmapped_df, zones_df)
    )


def zone_distribution(
    spark: SparkSession, source: str, zones: str | None = None
) -> DataFrame:
    """Count the cleaned listings per zone."""
    raw_df = read_listings(spark, source)
    zones_df = read_zones(spark, zones or source)
    return cleaning.zone_distribution(cleaning.get_cleaned_locations(raw_df, zones_df))


def unparsed_values(spark: SparkSession, source: str) -> DataFrame:
    """List the raw ratings, costs and flags that cleaning turns into nulls."""
    return audits.unparsed_values(read_listings(spark, source))


def duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the duplicates that cleaning removes and the near-duplicates that it retains."""
    return audits.duplicate_audit(read_listings(spark, source))


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's cardinality and the distinct row count in one pass."""
    return profiling.estimate_cardinality(read_listings(spark, source))


def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Find the names, locations, types and cuisine lists that occur in at least 0.5% of rows."""
    return profiling.estimate_frequent_values(read_listings(spark, source))


def suggest_zones(
    spark: SparkSession, source: str, zones: str | None = None, max_edits: int = 2
) -> DataFrame:
    """Suggest a zone for each unmapped location by fuzzy matching against known locations."""
    raw_df = read_listings(spark, source)
    return matching.suggest_zones(raw_df, read_zones(spark, zones or source), max_edits)


def restaurant_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find names that would load separately but differ only in case, spacing or Unicode form."""
    return matching.name_variants(read_listings(spark, source))


def link_relisted_restaurants(spark: SparkSession, source: str) -> DataFrame:
    """Group listing IDs that refer to the same outlet, matching on name plus phone or address."""
    return matching.link_outlets(read_listings(spark, source))


def all_cuisines_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Report popularity and rating per cuisine, counting every cuisine in each listing."""
    return cuisines.cuisine_popularity(read_listings(spark, source))


def cuisine_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Report co-occurring cuisine pairs and their lift."""
    return cuisines.cuisine_pairs(read_listings(spark, source))


def _validate_deliveries(spark: SparkSession, gate: str | None) -> None:
    if gate is not None:
        with scratch_space(spark):
            csv_faults.require_well_formed(
                deliveries.read_malformed_file_blocks(spark, gate)
            )
