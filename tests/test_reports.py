"""Tests for reports and the dashboard: hand-computed edge cases and row ordering."""

import pytest

from dinescope.analytics import dashboard, findings, market, reports
from dinescope.analytics.dashboard import Filters
from dinescope.catalog import JOBS
from dinescope.plans.reports import (
    WELL_RATED_CUISINES_SQL,
    publish_report_tables,
    run_warehouse_sql,
)
from dinescope.sources.tables import read_table
from tests.building import make_fact, build_star
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    run_specification,
    collect_tuples,
)


def test_top_neighbourhoods_rounds_mean_once_and_excludes_small_groups(spark):
    facts = [make_fact(3.8)] * 50 + [make_fact(3.7)] * 951
    facts += [make_fact(5.0, location_id=2)] * 9 + [make_fact(None, location_id=2)]
    top_df = reports.top_neighbourhoods(build_star(spark, facts))
    assert collect_tuples(top_df) == [("Area 01", "North", 3.70, 1001, 10_010)]


def test_cuisines_rank_by_unrounded_mean_and_types_by_rounded_mean(spark):
    facts = [make_fact(3.7)] * 99 + [make_fact(3.8)]
    facts += [
        make_fact(r, cuisine_id=2, rest_type_id=2, votes=None)
        for r in [3.7] * 96 + [3.8] * 4
    ]
    star = build_star(spark, facts)
    assert collect_tuples(reports.cuisine_popularity_vs_quality(star)) == [
        ("Cuisine 02", 100, None, 3.7, 1, 1),
        ("Cuisine 01", 100, 1000, 3.7, 2, 2),
    ]
    assert collect_tuples(
        reports.restaurant_type_performance(star).select("rating_rank")
    ) == [(1,), (1,)]


def test_null_online_flag_forms_separate_group_with_offline_label(spark):
    star = build_star(
        spark, [make_fact(online_order_flag=flag) for flag in (True, False, None)]
    )
    labels = sorted(
        row.order_type for row in reports.online_order_impact(star).collect()
    )
    assert labels == ["No Online Order", "No Online Order", "Online Available"]


def test_tied_costs_are_distributed_across_quartiles(spark):
    quartiles_df = reports.cost_quartiles_by_zone(build_star(spark, [make_fact()] * 10))
    assert [row.cost_quartile for row in quartiles_df.collect()] == [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_vote_threshold_includes_unrated_listings(spark):
    pairs = [(None, 1), (4.0, 2), (4.0, 3), (3.0, 10)]
    star = build_star(
        spark, [make_fact(rating, votes=votes) for rating, votes in pairs]
    )
    assert findings.most_voted_vs_city(star).first().vote_threshold == 7.9
    assert [row.votes for row in reports.popular_but_poorly_rated(star).collect()] == [
        10
    ]


def test_market_signal_requires_both_cost_and_rating_to_differ(spark):
    def get_signals(south_cost: int) -> list[tuple]:
        facts = [
            make_fact(3.0),
            make_fact(4.0, location_id=2, avg_cost_for_two=south_cost),
        ]
        gaps_df = reports.zone_market_gap(build_star(spark, facts))
        return collect_tuples(gaps_df.select("rating_gap", "market_signal"))

    assert get_signals(100) == [
        (-0.5, reports.POOR_VALUE_SIGNAL),
        (0.5, reports.GOOD_VALUE_SIGNAL),
    ]
    assert get_signals(500) == [(-0.5, "Balanced"), (0.5, "Balanced")]


@pytest.mark.usefixtures("as_if_large")
def test_top_listings_excludes_unnamed_listings_before_limit(spark):
    facts = [make_fact(5.0, restaurant_id=500)] * 40 + [
        make_fact(n / 10) for n in range(1, 9)
    ]
    top_df = market.top_listings_per_neighbourhood(build_star(spark, facts), limit=3)
    assert_same_rows(
        top_df.select("position", "rating"), [(1, 0.8), (2, 0.7), (3, 0.6)]
    )


def test_correlation_is_undefined_for_constant_measure(spark):
    star = build_star(spark, [make_fact(n / 10, votes=n) for n in range(1, 40)])
    correlations_df = findings.measure_correlations(star).dropna()
    assert_same_rows(correlations_df, [("rating", "votes", 39, 1.0)])


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        (Filters(), [1, 2, 3, 4]),
        (Filters(zones=["North"]), [1, 4]),
        (Filters(zones=[]), []),
        (Filters(online=False), [2]),
        (Filters(zones=["North", "South"], types=["Type 01"], online=True), [1]),
    ],
)
def test_each_dashboard_filter_is_optional(spark, filters, ids):
    facts = [
        make_fact(),
        make_fact(location_id=2, online_order_flag=False),
        make_fact(location_id=None, online_order_flag=None),
        make_fact(rest_type_id=500),
    ]
    star = filters.apply(build_star(spark, facts))
    assert sorted(row.id for row in star.wide().collect()) == ids
    assert sum(
        row.listings for row in dashboard.type_volume_share(star).collect()
    ) == len(ids)


@pytest.mark.parametrize(
    ("job", "order"),
    [
        ("top_neighbourhoods", lambda row: (-row.avg_rating, row.neighbourhood)),
        ("cuisine_popularity_vs_quality", lambda row: row.popularity_rank),
        ("cost_quartiles_by_zone", lambda row: (row.zone, row.cost_quartile)),
        ("popular_but_poorly_rated", lambda row: -row.votes),
        ("restaurant_type_performance", lambda row: row.rating_rank),
        ("zone_market_gap", lambda row: -row.zone_avg_cost),
        ("neighbourhood_features", lambda row: -row.total_restaurants),
        ("unmapped_locations", lambda row: -row.listings),
    ],
)
def test_report_rows_are_sorted(spark, settings, sample, job, order):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = JOBS[job](spark, sample).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=order)


def test_publishing_overwrites_existing_reports(spark, sample, awkward, output):
    publish_report_tables(spark, awkward, output)
    publish_report_tables(spark, sample, output)
    for name in reports.STANDARD_REPORTS:
        assert_matches_sql(
            read_table(spark, output, name), run_specification(sample, name)
        )


def test_warehouse_sql_runs_default_and_custom_queries(spark, sample):
    assert_matches_sql(
        run_warehouse_sql(spark, sample), run_sql(sample, WELL_RATED_CUISINES_SQL)
    )
    custom_query = "SELECT name FROM dim_restaurant UNION ALL SELECT type_name FROM dim_restaurant_type"
    assert_matches_sql(
        run_warehouse_sql(spark, sample, custom_query), run_sql(sample, custom_query)
    )
