"""A container for the five tables of the warehouse's star schema."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.operators.joins import lookup_join
from dinescope.schema import (
    DASHBOARD_LISTINGS,
    DIMENSIONS,
    FACT,
    STAR_TABLES,
    Dimension,
    Table,
)
from dinescope.sources.tables import read_table


class Star:
    """A fact table and its four dimensions.

    Tables are opened lazily and memoized, so all queries on one `Star` see the same files, and a
    report requires only the tables it reads.
    """

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open = cache(open_table)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, without_batch: str | None = None
    ) -> "Star":
        """Open the warehouse stored in `folder`, optionally excluding one batch."""
        return cls(lambda table: read_table(spark, folder, table, without_batch))

    @classmethod
    def of(cls, dataframes: Mapping[Table, DataFrame]) -> "Star":
        """Create a `Star` from existing DataFrames."""
        return cls(dataframes.__getitem__)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def facts(self) -> DataFrame:
        return self[FACT]

    @property
    def rated_facts(self) -> DataFrame:
        return self.facts.filter(F.col("rating").isNotNull())

    def label(
        self, df: DataFrame, *dimensions: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Join dimension attributes onto fact rows. An inner join drops unmatched rows."""
        for dimension in dimensions:
            df = lookup_join(
                df, self._members(dimension), dimension.key, how, self.facts
            )
        return df

    def label_totals(
        self, df: DataFrame, *dimensions: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Like `label`, but for rows already aggregated by their join keys, which have no skew."""
        for dimension in dimensions:
            df = df.join(self._members(dimension), dimension.key, how)
        return df

    def wide(self, *extra_columns: str) -> DataFrame:
        """Return all facts denormalized. Unmatched foreign keys yield null attributes."""
        joined = self.label(self.facts, *DIMENSIONS, how="left")
        denormalized = joined.select(
            FACT.key, *extra_columns, *DASHBOARD_LISTINGS.columns[1:]
        )
        return denormalized.withColumn("rating", F.col("rating").cast("double"))

    def register_views(self) -> None:
        """Register each of the five tables as a temporary view with the same name."""
        for table in STAR_TABLES:
            self[table].createOrReplaceTempView(table.name)

    def _members(self, dimension: Dimension) -> DataFrame:
        return self[dimension].select(dimension.key, *dimension.texts)
