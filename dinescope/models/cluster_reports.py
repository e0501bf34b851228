"""Report tables for a fitted neighbourhood clustering model."""

from pyspark.sql import DataFrame, SparkSession

from dinescope.models.clusters import ASSIGNMENTS_TABLE, NeighbourhoodClusters
from dinescope.models.features import NEIGHBOURHOOD_KEYS
from dinescope.operators.joins import lookup_join
from dinescope.sources.tables import read_table


def build_report_tables(model: NeighbourhoodClusters) -> dict[str, DataFrame]:
    """Return the reports keyed by table name, using profile-matched cluster names throughout."""
    return {
        "name_clusters_by_profile": model.fitting_names(),
        "cluster_profiles": model.profiles(model.names),
        "cluster_top_members": model.top_members(),
        "cluster_zone_crosstab": model.zone_crosstab(),
        "cluster_plot_points": model.plot_points(),
    }


def read_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Join each neighbourhood's saved cluster assignment with the saved report tables."""

    def read_columns(table: str, *columns: str) -> DataFrame:
        return read_table(spark, folder, table).selectExpr(*columns)

    assignments = read_columns(
        ASSIGNMENTS_TABLE, *NEIGHBOURHOOD_KEYS, "avg_votes", "cluster"
    )
    plot_points = read_columns(
        "cluster_plot_points", *NEIGHBOURHOOD_KEYS, "pc1", "pc2", "labelled"
    )
    profiles = read_columns(
        "cluster_profiles",
        "cluster",
        "name",
        "members",
        "avg_votes AS cluster_avg_votes",
    )
    top_members = read_columns("cluster_top_members", "cluster", "top_neighbourhoods")
    crosstab = read_columns("cluster_zone_crosstab", "cluster", "zone", "zone_share")

    points = assignments.join(plot_points, list(NEIGHBOURHOOD_KEYS))
    cluster_stats = profiles.join(top_members, "cluster").join(crosstab, "cluster")
    output_cols = dict.fromkeys([*points.columns, *cluster_stats.columns])
    return lookup_join(
        points, cluster_stats, ["cluster", "zone"], spread_like=assignments
    ).select(*output_cols)
