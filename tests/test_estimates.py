"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from dinescope.listings.profiling import (
    DESCRIPTIVE_COLUMNS,
    estimate_cardinality,
    estimate_frequent_values,
)
from dinescope.plans import reports, scrape
from tests.comparing import assert_same_rows, run_specification, collect_tuples


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def is_near_percentile(value: int, values: list[int], percentile: int) -> bool:
    values = sorted(values)
    target_rank = len(values) * percentile / 100
    tolerance = len(values) / 1000 + 1
    min_rank = bisect_left(values, value) + 1
    max_rank = bisect_right(values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def assert_last_column_is_close(estimates_df, exact):
    actual = {row[:-1]: row[-1] for row in estimates_df.collect()}
    assert actual == {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in exact.fetchall()
    }


def test_column_and_row_cardinality_within_error_bounds(spark, source):
    estimates_df = scrape.approx_column_cardinality(spark, source)
    assert_last_column_is_close(
        estimates_df, run_specification(source, "exact_column_cardinality")
    )


def test_frequent_values_within_error_bounds(spark, source):
    estimates = scrape.approx_frequent_values(spark, source).collect()
    exact = run_specification(source, "exact_value_counts").fetchall()
    for name in DESCRIPTIVE_COLUMNS:
        counts = {value: count for column, value, count in exact if column == name}
        total = sum(counts.values())
        actual = {row.value: row for row in estimates if row.column_name == name}
        assert actual.keys() >= {
            value for value, count in counts.items() if count >= 0.005 * total
        }
        for value, row in actual.items():
            assert counts[value] >= 0.004 * total
            assert abs(row.approx_count - counts[value]) <= 0.001 * total
            assert row.non_null == total


def test_zone_percentiles_within_error_bounds(spark, source):
    facts = run_specification(source, "dashboard_dataset").df().dropna(subset="zone")
    estimates = reports.approx_zone_percentiles(spark, source).collect()
    assert len(estimates) == facts.zone.nunique() * 8
    for zone, measure, percentile, n, value in estimates:
        values = facts[facts.zone == zone][measure].dropna().tolist()
        assert n == len(values)
        assert is_near_percentile(value, values, percentile)


def test_listings_are_exact_for_estimated_threshold(spark, source):
    facts = run_specification(source, "dashboard_dataset")
    actual_df = reports.approx_popular_but_poorly_rated(spark, source)
    [threshold] = {row.vote_threshold for row in actual_df.collect()}
    assert is_near_percentile(threshold, facts.df().votes.dropna().tolist(), 90)

    valid_facts = facts.filter("name IS NOT NULL AND zone IS NOT NULL")
    expected = valid_facts.filter(
        f"votes > {threshold} AND rating < {facts.df().rating.mean()}"
    )
    assert_same_rows(
        actual_df.drop("vote_threshold"),
        expected.select(*actual_df.columns[:-1]).fetchall(),
    )


def test_restaurant_counts_by_area_within_error_bounds(spark, source):
    estimates_df = reports.approx_restaurants_by_area(spark, source)
    assert_last_column_is_close(
        estimates_df, run_specification(source, "exact_restaurants_by_area")
    )


def test_error_bounds_hold_when_sketch_capacity_is_exceeded(spark):
    # One value occurs in exactly 0.5% of rows and another in 0.39%. All other values are unique.
    value_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 256 = 1 THEN 'rare' ELSE string(id) END"
    raw_df = spark.range(640_000).selectExpr(
        *(f"{value_expr} AS {name}" for name in DESCRIPTIVE_COLUMNS)
    )

    frequent_df = estimate_frequent_values(raw_df).select("value", "approx_count")
    assert collect_tuples(frequent_df) == [("", pytest.approx(3200, abs=640))] * 4
    cardinality_df = estimate_cardinality(raw_df).select("approx_distinct")
    assert (
        collect_tuples(cardinality_df)
        == [(pytest.approx(640_000 - 3200 - 2500 + 2, rel=0.05),)] * 5
    )
