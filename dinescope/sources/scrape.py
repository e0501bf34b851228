"""Readers for scraped listings and the zone lookup in any supported format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.errors import ConstraintError
from dinescope.schema import RAW_LISTINGS, REQUIRED_RAW_COLUMNS, ZONES
from dinescope.sources.csv_files import (
    read_raw_csv,
    require_columns,
    rename_csv_columns,
)
from dinescope.sources.files import require_input
from dinescope.sources.tables import read_table, table_path


def read_listings(spark: SparkSession, location: str) -> DataFrame:
    """Read raw listings from a `.csv` or `.parquet` path, or from a folder of tables.

    Extra columns are preserved.
    """
    path = _listings_path(spark, location)
    if path.endswith(".csv"):
        listings_df = read_raw_csv(spark, path)
    else:
        listings_df = spark.read.parquet(path, recursiveFileLookup=True)
    listings_df = rename_csv_columns(listings_df)
    require_columns(
        listings_df, REQUIRED_RAW_COLUMNS, f"the raw listings in {location}"
    )
    return listings_df


def read_zones(spark: SparkSession, location: str) -> DataFrame:
    """Read the location-to-zone lookup from a `.csv` or `.parquet` path, or a folder of tables."""
    location = location.rstrip("/")
    if not location.endswith((".csv", ".parquet")):
        return read_table(spark, location, ZONES)
    require_input(spark, location, "zone lookup")
    zones_df = spark.read.load(
        location, location.rpartition(".")[2], header=True, escape='"'
    )
    require_columns(zones_df, ZONES.columns, f"the zones in {location}")
    # A manually maintained file may repeat a location, which would duplicate listings in the join.
    duplicate = zones_df.groupBy("location").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ConstraintError(f"{location} lists {duplicate.location!r} more than once")
    return zones_df.select(*ZONES.columns)


def _listings_path(spark: SparkSession, location: str) -> str:
    path = location.rstrip("/")
    if not path.endswith((".csv", ".parquet")):
        path = table_path(path, RAW_LISTINGS.name)
    require_input(spark, path, "raw listings")
    return path
