"""Reports and analyses on the warehouse in the `source` directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dinescope.analytics import estimates, findings, market, reports
from dinescope.operators.joins import union_all
from dinescope.session import run_in_parallel
from dinescope.sources.scratch import leaves_no_scratch, new_scratch_path
from dinescope.sources.tables import write_table
from dinescope.warehouse.star import Star
from dinescope.warehouse.storage import read_verified

# Example ad hoc query: in each zone, which three cuisines have the most listings
# rated above the citywide mean?
WELL_RATED_CUISINES_SQL = """
WITH well_rated AS (
    SELECT location_id, cuisine_id, count(*) AS listings, sum(votes) AS total_votes
    FROM fact_restaurant_performance
    WHERE rating * (SELECT count(rating) FROM fact_restaurant_performance)
        > (SELECT sum(CAST(rating AS decimal(8, 1))) FROM fact_restaurant_performance)
    GROUP BY location_id, cuisine_id
),
placed AS (
    SELECT
        zone,
        cuisine_name,
        CAST(sum(listings) AS bigint) AS listings,
        CAST(sum(total_votes) AS bigint) AS total_votes,
        row_number() OVER (PARTITION BY zone ORDER BY sum(listings) DESC, cuisine_name) AS place
    FROM well_rated
    JOIN dim_location USING (location_id)
    JOIN dim_cuisine USING (cuisine_id)
    GROUP BY zone, cuisine_name
)
SELECT zone, CAST(place AS int) AS place, cuisine_name, listings, total_votes
FROM placed
WHERE place <= 3
ORDER BY zone, place
"""


def top_neighbourhoods(
    spark: SparkSession, source: str, min_listings: int = 10, limit: int = 10
) -> DataFrame:
    """Find the top-rated neighbourhoods among those with enough rated listings."""
    return reports.top_neighbourhoods(Star.read(spark, source), min_listings, limit)


def cuisine_popularity_vs_quality(spark: SparkSession, source: str) -> DataFrame:
    """Rank cuisines by votes and by rating, to compare popularity with quality."""
    return reports.cuisine_popularity_vs_quality(Star.read(spark, source))


def online_order_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare rating, votes and cost of listings with and without online ordering."""
    return reports.online_order_impact(Star.read(spark, source))


def cost_quartiles_by_zone(spark: SparkSession, source: str) -> DataFrame:
    """Assign each priced listing to a cost quartile within its zone."""
    return reports.cost_quartiles_by_zone(Star.read(spark, source))


def popular_but_poorly_rated(
    spark: SparkSession, source: str, percent: int = 90
) -> DataFrame:
    """Find listings with high vote counts that are rated below the citywide mean."""
    return reports.popular_but_poorly_rated(Star.read(spark, source), percent)


def restaurant_type_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return rating, votes, cost, online share and ranks for each restaurant type."""
    return reports.restaurant_type_performance(Star.read(spark, source))


def zone_market_gap(spark: SparkSession, source: str) -> DataFrame:
    """Flag zones with higher cost and lower rating than the city overall, or vice versa."""
    return reports.zone_market_gap(Star.read(spark, source))


@leaves_no_scratch
def publish_report_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the seven standard reports as tables, all from the same warehouse snapshot."""
    output = output or new_scratch_path(spark, "reports")
    star = read_verified(spark, source)

    def publish_report(name: str) -> DataFrame:
        report_df = write_table(reports.STANDARD_REPORTS[name](star), output, name)
        return report_df.selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"{len(report_df.columns)} AS column_count",
        )

    return union_all(
        run_in_parallel(
            spark, [partial(publish_report, name) for name in reports.STANDARD_REPORTS]
        )
    )


def run_warehouse_sql(
    spark: SparkSession, source: str, sql: str = WELL_RATED_CUISINES_SQL
) -> DataFrame:
    """Run a Spark SQL query over the five tables, which remain registered as temporary views."""
    Star.read(spark, source).register_views()
    return spark.sql(sql)


def top_decile_vs_city(spark: SparkSession, source: str) -> DataFrame:
    """Compare the rating of listings in the top vote decile with the citywide mean."""
    return findings.most_voted_vs_city(Star.read(spark, source), percent=90)


def vote_band_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Summarize listing ratings by vote decile, from lowest to highest."""
    return findings.vote_band_ratings(Star.read(spark, source))


def measure_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of rating, votes, cost, online ordering and table booking."""
    return findings.measure_correlations(Star.read(spark, source))


def online_uplift_like_for_like(spark: SparkSession, source: str) -> DataFrame:
    """Compare online and offline listings of the same neighbourhood and type, per zone."""
    return findings.online_uplift_like_for_like(Star.read(spark, source))


def zone_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return each zone's size and rating, with its densest and its top-rated neighbourhood."""
    return market.zone_leaders(Star.read(spark, source))


def neighbourhood_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each neighbourhood's size, variety, rating and cost."""
    return market.neighbourhood_summary(Star.read(spark, source))


def top_listings_per_neighbourhood(
    spark: SparkSession, source: str, limit: int = 5
) -> DataFrame:
    """Return the top-rated listings in each neighbourhood."""
    return market.top_listings_per_neighbourhood(Star.read(spark, source), limit)


def chain_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return reach, rating and consistency of restaurants listed in multiple neighbourhoods."""
    return market.chain_performance(Star.read(spark, source))


def neighbourhood_cuisine_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find cuisines underrepresented in each neighbourhood relative to the citywide mix."""
    return market.neighbourhood_cuisine_gaps(Star.read(spark, source))


def approx_zone_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate cost and vote percentiles per zone, within a relative rank error of 0.0001."""
    return estimates.zone_percentiles(Star.read(spark, source))


def approx_popular_but_poorly_rated(spark: SparkSession, source: str) -> DataFrame:
    """Find popular but poorly rated listings using an approximate vote threshold."""
    return estimates.popular_but_poorly_rated(Star.read(spark, source))


def approx_restaurants_by_area(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct restaurant counts per neighbourhood, per zone and citywide."""
    return estimates.restaurants_by_area(Star.read(spark, source))
