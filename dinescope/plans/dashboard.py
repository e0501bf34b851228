"""Dashboard datasets built from the warehouse in the `source` directory.

`zones`, `types` and `online` are the dashboard filters; passing None disables a filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dinescope.analytics import dashboard
from dinescope.analytics.dashboard import Filters
from dinescope.sources.scratch import new_scratch_path
from dinescope.warehouse import layout
from dinescope.warehouse.star import Star

FilterValues = Sequence[str] | None


def dashboard_dataset(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the denormalized facts to the `dashboard_listings` table, partitioned by zone."""
    output = output or new_scratch_path(spark, "dashboard")
    layout.write_dashboard_listings(Star.read(spark, source).wide(), output)
    return layout.read_dashboard_listings(spark, output)


def dashboard_slice(
    spark: SparkSession,
    source: str,
    zones: FilterValues = ("South", "East"),
    types: FilterValues = ("Counter Meals", "Family Table", "Coffee Room"),
    online: bool | None = True,
) -> DataFrame:
    """Return the filtered listings; defaults to casual dining with online ordering in two zones."""
    return Filters(zones, types, online).apply(Star.read(spark, source)).wide()


def dashboard_filter_totals(spark: SparkSession, source: str) -> DataFrame:
    """Precompute the dashboard metrics for every combination of its three filters."""
    return dashboard.filter_totals(Star.read(spark, source))


def rating_by_neighbourhood(
    spark: SparkSession,
    source: str,
    zones: FilterValues = None,
    types: FilterValues = None,
    online: bool | None = None,
) -> DataFrame:
    """Return the mean rating per neighbourhood for the bar chart."""
    star = Filters(zones, types, online).apply(Star.read(spark, source))
    return dashboard.rating_by_neighbourhood(star)


def cuisine_scatter(
    spark: SparkSession,
    source: str,
    zones: FilterValues = None,
    types: FilterValues = None,
    online: bool | None = None,
) -> DataFrame:
    """Return votes and rating per cuisine, citywide and by zone, for the scatter plot."""
    star = Filters(zones, types, online).apply(Star.read(spark, source))
    return dashboard.cuisine_scatter(star)


def online_order_kpis(
    spark: SparkSession,
    source: str,
    zones: FilterValues = None,
    types: FilterValues = None,
    online: bool | None = None,
) -> DataFrame:
    """Return the online ordering KPIs: vote uplift and rating difference."""
    star = Filters(zones, types, online).apply(Star.read(spark, source))
    return dashboard.online_order_kpis(star)


def cost_box_stats(
    spark: SparkSession,
    source: str,
    zones: FilterValues = None,
    types: FilterValues = None,
    online: bool | None = None,
) -> DataFrame:
    """Return cost quartiles, whiskers and outliers per zone for the box plot."""
    star = Filters(zones, types, online).apply(Star.read(spark, source))
    return dashboard.cost_box_stats(star)


def type_volume_share(
    spark: SparkSession,
    source: str,
    zones: FilterValues = None,
    types: FilterValues = None,
    online: bool | None = None,
) -> DataFrame:
    """Return the listing count and share per restaurant type for the donut chart."""
    star = Filters(zones, types, online).apply(Star.read(spark, source))
    return dashboard.type_volume_share(star)
