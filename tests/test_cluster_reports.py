"""Tests for publishing a clustering fit with its reports, and for feature variance explained by zone."""

from collections import Counter

import pytest

from dinescope.errors import MissingInputError
from dinescope.models.features import FeatureSpace, neighbourhood_features
from dinescope.plans import modelling
from dinescope.sources.tables import read_table
from tests.building import make_fact, build_star, build_warehouse_tables, write_folder
from tests.comparing import assert_same_rows, collect_tuples
from tests.stopping import Stopped, stop_while_writing

REPORTS = (
    modelling.name_clusters_by_profile,
    modelling.cluster_profiles,
    modelling.cluster_top_members,
    modelling.cluster_zone_crosstab,
    modelling.cluster_plot_points,
)


def read_cluster_counts(spark, folder: str) -> set[int]:
    """Return the set of cluster counts across the stored assignment and report tables."""
    tables = ["cluster_assignments", *(report.__name__ for report in REPORTS)]
    return {
        len({row.cluster for row in read_table(spark, folder, t).collect()})
        for t in tables
    }


def test_reports_match_returned_cluster_assignments(spark, sample, output):
    overview_df = modelling.publish_cluster_reports(spark, sample, output)
    assignments_df = modelling.cluster_neighbourhoods(spark, sample)
    columns = ["neighbourhood", "zone", "avg_votes", "cluster"]
    assert_same_rows(overview_df.select(columns), assignments_df.select(columns))
    for report in REPORTS:
        assert_same_rows(
            read_table(spark, output, report.__name__), report(spark, sample)
        )

    rows = overview_df.collect()
    zone_counts = Counter(row.zone for row in rows)
    for row in rows:
        members = [other for other in rows if other.cluster == row.cluster]
        top_members = sorted(
            members, key=lambda member: (-member.avg_votes, member.neighbourhood)
        )[:5]
        mean_votes = sum(member.avg_votes for member in members) / len(members)
        assert row.members == len(members)
        assert row.cluster_avg_votes == pytest.approx(mean_votes, abs=0.0051)
        assert row.top_neighbourhoods == " | ".join(
            member.neighbourhood for member in top_members
        )
        assert (
            row.zone_share
            == sum(member.zone == row.zone for member in members)
            / zone_counts[row.zone]
        )


def test_reports_are_rebuilt_in_place_without_warehouse(spark, awkward, output):
    initial_rows = collect_tuples(
        modelling.publish_cluster_reports(spark, awkward, output, 3, starts=2, seed=7)
    )
    assert_same_rows(
        modelling.publish_cluster_reports(spark, output, output), initial_rows
    )
    assert collect_tuples(read_table(spark, output, "cluster_settings")) == [(3, 2, 7)]
    report_dfs = (read_table(spark, output, report.__name__) for report in REPORTS[:2])
    assert_same_rows(*(df.select("cluster", "name") for df in report_dfs))


def test_reports_stay_consistent_after_interruption_and_rerun(spark, sample, output):
    modelling.publish_cluster_reports(spark, sample, output, clusters=5)
    with pytest.raises(Stopped), stop_while_writing("cluster_top_members"):
        modelling.publish_cluster_reports(spark, sample, output, clusters=2)
    assert read_cluster_counts(spark, output) == {5}
    modelling.publish_cluster_reports(spark, sample, output, clusters=2)
    assert read_cluster_counts(spark, output) == {2}


def test_writes_empty_tables_when_no_points_to_cluster(spark, tmp_path, output):
    source = write_folder(tmp_path / "source", build_warehouse_tables([make_fact()]))
    assert modelling.publish_cluster_reports(spark, source, output).isEmpty()
    assert read_cluster_counts(spark, output) == {0}


def test_missing_warehouse_error_includes_table_name(spark, tmp_path, output):
    with pytest.raises(MissingInputError, match="fact_restaurant_performance"):
        modelling.publish_cluster_reports(spark, str(tmp_path), output)


def test_computes_variance_explained_by_zone_per_feature(spark):
    # Locations 1 and 3 are North, 2 and 4 South. Costs deviate from the overall mean by 150, 50, 50
    # and 150, and each zone mean by 50, so the explained variance ratio is 4 * 50^2 / (2 * (150^2 + 50^2)).
    locations = [(1, 3.0, 10), (2, 4.0, 10), (3, 3.0, 30), (4, 4.0, 30)]
    facts = [
        make_fact(r, location_id=n, votes=v, avg_cost_for_two=100 * n)
        for n, r, v in locations
    ]
    space = FeatureSpace.of(neighbourhood_features(build_star(spark, facts * 5)))
    expected_ratios = {"avg_rating": 1.0, "avg_votes": 0.0, "avg_cost": 0.2, "all": 0.4}
    expected_ratios |= dict.fromkeys(
        ["pct_online_order", "pct_book_table", "cuisine_diversity"]
    )
    assert_same_rows(
        space.variance_between_zones(),
        [(f, 4, 2, ratio) for f, ratio in expected_ratios.items()],
    )

    empty_space = FeatureSpace.of(neighbourhood_features(build_star(spark, facts)))
    assert_same_rows(
        empty_space.variance_between_zones(), [(f, 0, 0, None) for f in expected_ratios]
    )
