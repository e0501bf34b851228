"""Incremental neighbourhood ranking whose cost scales with the volume of changes in the feed.

Streaming state tracks each listing's contribution to its location. An update retracts the old
contribution and adds the new one. These deltas are applied to stored totals, which are then ranked.
"""

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dinescope.analytics.reports import rank_by_avg_rating
from dinescope.functions.parsing import is_valid_rating
from dinescope.listings.changes import is_removal, filter_valid_updates
from dinescope.listings.cleaning import deduplicate_listings, parse_listings, with_zone
from dinescope.schema import UPDATES
from dinescope.sources.files import is_committed
from dinescope.sources.keyed_table import KeyedTable
from dinescope.sources.scrape import read_listings, read_zones
from dinescope.sources.scratch import leaves_no_scratch, new_scratch_path
from dinescope.sources.tables import read_table, table_path, write_table
from dinescope.streaming.feeds import read_feed, write_micro_batches

_RANKING_TABLE = "top_neighbourhoods"
_TOTALS_TABLE = "neighbourhood_totals"
_SCRAPED_CONTRIBUTIONS_TABLE = "scraped_contributions"

_MEASURE_EXPRESSIONS = {
    "rated_listings": "1",
    "rating_tenths": "CAST(rate AS decimal(8, 1)) * 10",
    "votes": "coalesce(votes, 0)",
    "voted_listings": "int(votes IS NOT NULL)",
}
_MEASURE_SCHEMA = ", ".join(
    ["location string", *(f"{name} bigint" for name in _MEASURE_EXPRESSIONS)]
)
_CONTRIBUTION_SCHEMA = f"listing_id bigint, is_update boolean, observed bigint, update_id bigint, {_MEASURE_SCHEMA}"

# Listings whose IDs differ only in this many low-order bits share one state store entry.
_BUCKET_BITS = 10


@leaves_no_scratch
def stream_top_neighbourhoods(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zones: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `top_neighbourhoods` as scraped listings are rerated, relocated or removed."""
    output = output or new_scratch_path(spark, "top-neighbourhoods")
    zones_df = read_zones(spark, zones or source)
    totals = KeyedTable(spark, output, _TOTALS_TABLE, ["location"])

    def write_batch(deltas_df: DataFrame, batch_id: int) -> None:
        affected_df = totals.read().join(
            deltas_df.select("location").distinct(), "location"
        )
        totals.apply(
            _sum_by_location(affected_df.unionByName(deltas_df)), version=batch_id + 1
        )
        write_table(
            _rank_neighbourhoods(totals.read(), zones_df), output, _RANKING_TABLE
        )

    if not is_committed(spark, table_path(output, _SCRAPED_CONTRIBUTIONS_TABLE)):
        write_table(
            _build_scrape_contributions(read_listings(spark, source)),
            output,
            _SCRAPED_CONTRIBUTIONS_TABLE,
        )
    if totals.version is None:
        totals.create(
            _sum_by_location(read_table(spark, output, _SCRAPED_CONTRIBUTIONS_TABLE))
        )

    # Bootstrap the state from the scrape as a second streaming source, which is read only once.
    initial_df = spark.readStream.schema(_CONTRIBUTION_SCHEMA).parquet(
        table_path(output, _SCRAPED_CONTRIBUTIONS_TABLE)
    )
    updates_df = _build_update_contributions(read_feed(spark, source, UPDATES))
    contributions_df = initial_df.where("listing_id IS NOT NULL").unionByName(
        updates_df
    )
    write_micro_batches(
        _compute_deltas(contributions_df), write_batch, output, _TOTALS_TABLE, every
    )
    return read_table(spark, output, _RANKING_TABLE).orderBy(
        F.desc("avg_rating"), "neighbourhood"
    )


def _measure_columns(is_included: Column) -> list[Column]:
    is_rated = (
        is_included & F.col("location").isNotNull() & is_valid_rating(F.col("rate"))
    )
    return [
        F.when(is_rated, F.expr(expression)).otherwise(0).cast("bigint").alias(name)
        for name, expression in _MEASURE_EXPRESSIONS.items()
    ]


def _build_scrape_contributions(raw_df: DataFrame) -> DataFrame:
    """Return one initial contribution per listing ID and location that sorts before any update."""
    listings_df = deduplicate_listings(
        raw_df, ["listing_id", "location", "rate", "votes"]
    )
    measures_df = listings_df.select(
        "listing_id", "location", *_measure_columns(F.lit(True))
    )
    totals_df = _sum_by_location(measures_df.where("rated_listings > 0"), "listing_id")
    ordering_columns = ("false AS is_update", "0L AS observed", "0L AS update_id")
    return totals_df.selectExpr(
        "listing_id", *ordering_columns, "location", *_MEASURE_EXPRESSIONS
    )


def _build_update_contributions(updates_df: DataFrame) -> DataFrame:
    """Return each listing's latest contribution per Arrow batch, limiting skew from hot keys."""

    def keep_latest_per_listing(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sorted_pdf = pdf.sort_values(["observed", "update_id"])
            yield sorted_pdf.drop_duplicates("listing_id", keep="last")

    ordering_columns = (
        F.lit(True).alias("is_update"),
        F.unix_micros("scraped_at").alias("observed"),
    )
    contributions_df = parse_listings(filter_valid_updates(updates_df)).select(
        "listing_id",
        *ordering_columns,
        "update_id",
        "location",
        *_measure_columns(~is_removal()),
    )
    return contributions_df.mapInPandas(keep_latest_per_listing, _CONTRIBUTION_SCHEMA)


def _compute_deltas(contributions_df: DataFrame) -> DataFrame:
    """Compute each micro-batch's deltas to the totals, which already include the full scrape."""
    measures = list(_MEASURE_EXPRESSIONS)

    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        rows_by_listing = defaultdict(list)
        deltas = defaultdict(lambda: [0] * len(measures))

        def get_sort_key(row: tuple) -> tuple:
            return row.is_update, row.observed, row.update_id

        def add_delta(row: tuple, sign: int) -> None:
            for index, name in enumerate(measures):
                deltas[row.location][index] += sign * getattr(row, name)

        for row in state.get[0] if state.exists else []:
            rows_by_listing[row.listing_id].append(row)
        for row in (row for pdf in batches for row in pdf.itertuples(index=False)):
            if row.is_update:
                add_delta(row, 1)
            current_rows = rows_by_listing[row.listing_id]
            if (
                current_rows
                and current_rows[0].is_update
                and get_sort_key(row) <= get_sort_key(current_rows[0])
            ):
                add_delta(row, -1)
                continue
            while row.is_update and current_rows:
                add_delta(current_rows.pop(), -1)
            current_rows.append(row)
        state.update(
            (
                [
                    tuple(row)
                    for current_rows in rows_by_listing.values()
                    for row in current_rows
                ],
            )
        )
        nonzero_deltas = [
            (location, *sums) for location, sums in deltas.items() if any(sums)
        ]
        if nonzero_deltas:
            yield pd.DataFrame(nonzero_deltas, columns=["location", *measures])

    bucketed_df = contributions_df.withColumn(
        "bucket", F.shiftright("listing_id", _BUCKET_BITS)
    )
    state_schema = f"listings array<struct<{_CONTRIBUTION_SCHEMA}, bucket bigint>>"
    return bucketed_df.groupBy("bucket").applyInPandasWithState(
        update_state,
        _MEASURE_SCHEMA,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _sum_by_location(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "location").agg(
        *(F.sum(name).alias(name) for name in _MEASURE_EXPRESSIONS)
    )


def _rank_neighbourhoods(totals_df: DataFrame, zones: DataFrame) -> DataFrame:
    with_votes_df = totals_df.withColumn(
        "total_votes", F.expr("IF(voted_listings > 0, votes, NULL)")
    )
    return rank_by_avg_rating(
        with_zone(with_votes_df, zones).withColumnRenamed("location", "neighbourhood")
    )
