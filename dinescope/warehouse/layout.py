"""Clustered and partitioned file layouts for data skipping and partition pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.errors import SetupError
from dinescope.schema import DASHBOARD_LISTINGS, FACT, FILTER_COLUMNS
from dinescope.sources.files import require_input
from dinescope.sources.tables import table_path, write_table

_ZONE_PARTITION_COLUMN = "zone_folder"


def write_clustered(
    facts: DataFrame,
    folder: str,
    cluster_by: Sequence[str],
    num_files: int | None = None,
) -> DataFrame:
    """Write the facts range-partitioned and sorted, so Parquet statistics enable data skipping.

    Skipping works best on the first `cluster_by` column. Without `num_files`, Spark sizes the files.
    """
    if not cluster_by or not set(cluster_by) <= set(FILTER_COLUMNS):
        raise SetupError(f"choose one or more of {', '.join(FILTER_COLUMNS)}")
    # Use the id as the last sort key so that skewed values are split evenly across files.
    sort_keys = [*cluster_by, FACT.key]
    facts = facts.to(FACT.schema)
    partitioned = (
        facts.repartitionByRange(num_files, *sort_keys)
        if num_files
        else facts.repartitionByRange(*sort_keys)
    )
    return write_table(partitioned.sortWithinPartitions(*sort_keys), folder, FACT.name)


def write_dashboard_listings(denormalized: DataFrame, folder: str) -> None:
    """Overwrite the dashboard table, partitioned by zone."""
    denormalized.withColumn(
        _ZONE_PARTITION_COLUMN, _zone_partition_value(F.col("zone"))
    ).write.save(
        table_path(folder, DASHBOARD_LISTINGS.name),
        format="parquet",
        mode="overwrite",
        partitionBy=_ZONE_PARTITION_COLUMN,
        partitionOverwriteMode="static",
    )


def read_dashboard_listings(
    spark: SparkSession, folder: str, zone: str | None = None
) -> DataFrame:
    """Read the dashboard table, pruning to a single partition if `zone` is given."""
    path = table_path(folder, DASHBOARD_LISTINGS.name)
    require_input(spark, path, f"table {DASHBOARD_LISTINGS.name}")
    df = spark.read.schema(
        DASHBOARD_LISTINGS.schema.add(_ZONE_PARTITION_COLUMN, "string")
    ).parquet(path)
    if zone is not None:
        df = df.filter(
            (F.col(_ZONE_PARTITION_COLUMN) == _zone_partition_value(F.lit(zone)))
            & (df.zone == zone)
        )
    return df.drop(_ZONE_PARTITION_COLUMN)


def _zone_partition_value(zone: Column) -> Column:
    """Return a path-safe partition value for a zone.

    The zone column stays in the data files because partition paths can't distinguish an empty
    string from null.
    """
    return F.when(zone.rlike(r"\A[\w -]{1,50}\z"), zone).otherwise(
        F.hex(F.xxhash64(zone))
    )
