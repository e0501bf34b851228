"""Read and write helpers shared by several jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dinescope.listings.cleaning import (
    clean_raw_listings,
    unmapped_locations,
    zone_distribution,
)
from dinescope.listings.profiling import null_report
from dinescope.schema import CLEANED_LISTINGS
from dinescope.session import run_in_parallel
from dinescope.sources.csv_files import publish_cleaned_csv
from dinescope.sources.files import require_separate_output
from dinescope.sources.scrape import read_listings, read_zones
from dinescope.sources.scratch import new_scratch_path
from dinescope.sources.tables import finish_replacement, write_table, write_tables


def cleaned_scrape(
    spark: SparkSession, source: str, zones: str | None = None
) -> DataFrame:
    """Read a scrape and return its cleaned listings without writing anything."""
    return clean_raw_listings(
        read_listings(spark, source), read_zones(spark, zones or source)
    )


def write_cleaned_listings(cleaned_df: DataFrame, output: str) -> DataFrame:
    """Write cleaned listings as Parquet and CSV, along with three data quality reports."""
    cleaned_df = write_table(cleaned_df, output, CLEANED_LISTINGS.name)
    reports = {
        "unmapped_locations": unmapped_locations(cleaned_df),
        "zone_distribution": zone_distribution(cleaned_df),
        "cleaned_nulls": null_report(cleaned_df),
    }
    export_csv = partial(publish_cleaned_csv, cleaned_df, output)
    run_in_parallel(
        cleaned_df.sparkSession, [export_csv, partial(write_tables, reports, output)]
    )
    return cleaned_df


def resolve_warehouse_output(
    spark: SparkSession, source: str, output: str | None
) -> str:
    """Resolve the output directory for warehouse tables, which must be separate from `source`."""
    output = output or new_scratch_path(spark, "warehouse")
    require_separate_output(spark, source, output)
    finish_replacement(spark, output)
    return output
