"""Tests for cleaning, profiling, matching and updating listings."""

import pytest
from pyspark.sql import functions as F

from dinescope.listings import audits, cleaning, history, matching, profiling
from dinescope.plans.changes import merge_listing_updates
from dinescope.plans.scrape import clean_listings
from dinescope.schema import RAW_LISTINGS, UPDATES, ZONES
from dinescope.sources.csv_files import read_cleaned_csv
from dinescope.sources.tables import read_table
from tests.building import (
    make_timestamp,
    make_dataframe,
    make_listing,
    update,
    write_folder,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_specification,
    collect_tuples,
)
from tests.shuffling import counting_shuffles

KNOWN_ZONES = [("Harbour", "South")]
DUPLICATE_LISTINGS = [
    make_listing(),
    make_listing(),
    make_listing(rate="4.1 /5"),
    make_listing(phone="+000 2"),
]


def test_deduplicates_after_parsing_and_before_dropping_columns(spark):
    raw_df = make_dataframe(spark, RAW_LISTINGS, DUPLICATE_LISTINGS)
    first, second = cleaning.clean_raw_listings(
        raw_df, make_dataframe(spark, ZONES, KNOWN_ZONES)
    ).collect()
    assert first == second
    assert collect_tuples(audits.duplicate_audit(raw_df)) == [(4, 1, 2, 1, 1, 0)]


def test_deduplication_allows_missing_optional_columns_and_includes_extra_columns(
    spark,
):
    raw_df = make_dataframe(spark, RAW_LISTINGS, DUPLICATE_LISTINGS).drop(
        *cleaning.UNUSED_COLUMNS, "listing_id"
    )
    zones_df = make_dataframe(spark, ZONES, KNOWN_ZONES)
    assert cleaning.clean_raw_listings(raw_df, zones_df).count() == 1
    assert collect_tuples(audits.duplicate_audit(raw_df)) == [(4, 2, 1, 1, 0, 0)]

    extended_df = raw_df.withColumn("page.url", F.explode(F.lit(["a", "b"])))
    assert_same_rows(
        cleaning.clean_raw_listings(extended_df, zones_df).select("`page.url`"),
        [("a",), ("b",)],
    )


def test_audit_shuffles_each_row_once(spark, as_if_large):
    raw_df = make_dataframe(
        spark, RAW_LISTINGS, [make_listing(listing_id=n) for n in range(2000)]
    )
    with counting_shuffles(spark) as shuffle_metrics:
        assert collect_tuples(audits.duplicate_audit(raw_df)) == [
            (2000, 0, 2000, 0, 0, 0)
        ]
    assert 2000 <= shuffle_metrics.rows < 2200


def test_audit_shuffles_short_values_instead_of_fingerprints(spark, as_if_large):
    rows = [
        make_listing(listing_id=n, phone=str(n), approx_cost=str(n))
        for n in range(2000)
    ]
    with counting_shuffles(spark) as shuffle_metrics:
        audits.duplicate_audit(make_dataframe(spark, RAW_LISTINGS, rows)).collect()
    assert shuffle_metrics.bytes < len(rows) * 3 * 32


def test_audit_has_no_collisions_for_short_or_long_values(spark, tmp_path):
    values = [
        None,
        "",
        ":",
        "-1",
        "0:",
        "1:x",
        "x",
        "é",
        *("x" * n for n in (19, 20, 21, 5000)),
    ]
    rows = [make_listing(phone=a, dish_liked=b) for a in values for b in values]
    rows += [
        make_listing(listing_id=2, rate=a, approx_cost=b)
        for a in values
        for b in values
    ]
    source = write_folder(tmp_path, {RAW_LISTINGS: rows * 2})
    audit_df = audits.duplicate_audit(read_table(spark, source, RAW_LISTINGS))
    assert_matches_sql(audit_df, run_specification(source, "duplicate_audit"))


def test_audit_counts_each_conflicting_id_once_and_ignores_null_ids(spark):
    variants = [
        {},
        {},
        {"votes": 1},
        {"votes": 1, "phone": None},
        {"name": None},
        {"name": ""},
    ]
    rows = [
        make_listing(listing_id=n, **overrides)
        for n in (1, 2, None)
        for overrides in variants
    ]
    rows += [make_listing(listing_id=3, rate=rate) for rate in (None, "", "NEW")] + [
        {},
        {},
    ]
    raw_df = make_dataframe(spark, RAW_LISTINGS, rows)
    assert collect_tuples(audits.duplicate_audit(raw_df)) == [(23, 4, 17, 2, 3, 2)]
    assert collect_tuples(audits.duplicate_audit(raw_df.limit(0))) == [
        (0, 0, 0, 0, 0, 0)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_id", [7, None])
def test_audit_distributes_hot_key_across_tasks(spark, settings, tmp_path, hot_id):
    settings({"spark.sql.shuffle.partitions": "16"})
    rows = [make_listing(listing_id=n // 2, votes=n // 3) for n in range(8000)]
    rows += [
        make_listing(listing_id=hot_id, votes=n % 500, phone=str(n % 1500))
        for n in range(4000)
    ]
    source = write_folder(tmp_path, {RAW_LISTINGS: rows})
    with counting_shuffles(spark) as shuffle_metrics:
        audit_df = audits.duplicate_audit(read_table(spark, source, RAW_LISTINGS))
        assert_matches_sql(audit_df, run_specification(source, "duplicate_audit"))
    assert shuffle_metrics.most_rows_in_a_task < len(rows) / 8


def test_cleaning_job_overwrites_tables_and_reports(spark, tmp_path, output):
    rows = [
        make_listing(location=location)
        for location in ("Harbour", "harbour", "Mill", None)
    ]
    rows.append(make_listing(location="Mill", rate="NEW"))
    source = write_folder(tmp_path, {RAW_LISTINGS: rows, ZONES: KNOWN_ZONES})

    clean_listings(spark, source, output)
    cleaned_df = clean_listings(spark, source, output)

    assert_same_rows(read_cleaned_csv(spark, output), cleaned_df)
    assert collect_tuples(cleaning.unmapped_locations(cleaned_df)) == [
        ("Mill", 2),
        ("harbour", 1),
    ]
    assert_same_rows(
        read_table(spark, output, "zone_distribution"), [("Other", 4), ("South", 1)]
    )
    assert_same_rows(
        read_table(spark, output, "cleaned_nulls"),
        [("location", 1, 5, 14), ("rate", 1, 5, 14)],
    )


def test_profile_rounds_half_to_even_and_breaks_ties_with_nulls_last(spark):
    rows = [make_listing(approx_cost=f"{n:02}") for n in range(15)] + [
        make_listing(approx_cost=None)
    ]
    profile = profiling.build_profile(
        make_dataframe(spark, RAW_LISTINGS, rows)
    ).collect()
    assert [
        r.pct for r in profile if (r.section, r.item) == ("nulls", "approx_cost")
    ] == [6.2]
    assert {r.item for r in profile if r.section == "approx_cost"} == {
        f"{n:02}" for n in range(15)
    }


def test_link_outlets_matches_transitively_and_ignores_blank_keys(spark):
    rows = [
        make_listing(listing_id=5, phone="a", address="x"),
        make_listing(listing_id=3, phone="a", address="y", name=" FIG tree"),
        make_listing(listing_id=9, phone="b", address="y"),
        make_listing(listing_id=1, phone="c", address="y", location="Mill"),
        make_listing(listing_id=2, phone="a", address="x", name="Plum Tree"),
        make_listing(listing_id=6, phone="", address=None),
        make_listing(listing_id=7, phone="", address=None),
        make_listing(listing_id=None, phone="c", address="x"),
    ]
    outlets_df = matching.link_outlets(make_dataframe(spark, RAW_LISTINGS, rows))
    singletons = [(listing_id, listing_id, 1) for listing_id in (1, 2, 6, 7)]
    assert_same_rows(outlets_df, [(3, 3, 3), (5, 3, 3), (9, 3, 3), *singletons])


def test_version_spans_days_and_reinsert_starts_new_version(spark):
    updates = [
        update(1, 1),
        update(2, 30, rate="4.1 /5", votes=99),
        update(3, 60),
        update(4, 61, rate="1.0/5"),
        update(5, 61, removed=True),
        update(6, 100),
    ]
    versions_df = history.build_listing_versions(
        make_dataframe(spark, UPDATES, updates * 2)
    ).orderBy("version")
    created_at, removed_at, reinserted_at = (
        make_timestamp(hours).replace(tzinfo=None) for hours in (1, 61, 100)
    )
    assert collect_tuples(
        versions_df.select("valid_from", "valid_to", "removed", "rate", "observations")
    ) == [
        (created_at, removed_at, False, 4.1, 3),
        (removed_at, reinserted_at, True, None, 1),
        (reinserted_at, None, False, 4.1, 1),
    ]


def test_history_shuffles_each_update_once(spark, as_if_large):
    rows = [update(n, n, listing_id=n % 500, approx_cost=str(n)) for n in range(2000)]
    with counting_shuffles(spark) as shuffle_metrics:
        assert (
            len(
                history.build_listing_versions(
                    make_dataframe(spark, UPDATES, rows)
                ).collect()
            )
            == 2000
        )
    assert 2000 <= shuffle_metrics.rows < 2200


def test_history_skips_invalid_updates_and_distinguishes_null_from_empty(spark):
    null_fields = dict.fromkeys(("location", "rate", "approx_cost", "online_order"))
    invalid_updates = [update(1, None), update(2, 1, listing_id=None)]
    rows = [update(3, 1, **null_fields), update(4, 30, **null_fields, removed=False)]
    rows += [
        update(5, 31, **null_fields | {"location": ""}),
        update(6, 32, **null_fields, removed=True),
    ]
    rows += [update(7, 60, removed=True), *invalid_updates]
    versions_df = history.build_listing_versions(
        make_dataframe(spark, UPDATES, rows * 2)
    )
    assert_same_rows(
        versions_df.select("version", "removed", "location", "observations"),
        [(1, False, None, 2), (2, False, "", 1), (3, True, None, 2)],
    )
    for updates in (invalid_updates, []):
        assert (
            history.build_listing_versions(
                make_dataframe(spark, UPDATES, updates)
            ).collect()
            == []
        )


def test_merge_is_idempotent_and_applies_only_newer_updates(spark, tmp_path, output):
    existing_listings = [
        make_listing(listing_id=n, phone=p) for n in (1, 2, None) for p in "ab"
    ]
    updates = [
        update(1, 5, votes=50),
        update(2, 5, listing_id=2, removed=True),
        update(3, 5, listing_id=3),
        update(4, None),
    ]
    source = write_folder(
        tmp_path,
        {RAW_LISTINGS: existing_listings, UPDATES: updates, ZONES: KNOWN_ZONES},
    )

    def run_merge():
        return merge_listing_updates(spark, source, output).select(
            "listing_id", "votes", "action"
        )

    expected = [(1, 50, "updated"), (3, 10, "inserted"), *[(None, 10, "kept")] * 2]
    assert_same_rows(run_merge(), expected)
    assert_same_rows(run_merge(), expected)

    stale_updates = [update(5, 1, votes=1), update(6, 1, listing_id=2)]
    write_folder(
        tmp_path,
        {UPDATES: [*stale_updates, update(7, 9, listing_id=3, votes=30)]},
        part=1,
    )
    assert_same_rows(
        run_merge(), [(1, 50, "updated"), (3, 30, "updated"), *expected[2:]]
    )
    rejected_df = read_table(spark, output, "rejected_updates")
    assert collect_tuples(rejected_df.select("update_id", "reason")) == [
        (4, "time_missing")
    ]


def test_merge_retains_tombstone_when_delete_is_no_longer_in_feed(
    spark, tmp_path, output
):
    def run_merge(*updates: dict) -> list[tuple]:
        input_tables = {
            RAW_LISTINGS: [make_listing()],
            UPDATES: list(updates),
            ZONES: KNOWN_ZONES,
        }
        merged_df = merge_listing_updates(
            spark, write_folder(tmp_path, input_tables), output
        )
        return collect_tuples(merged_df.select("update_id", "action"))

    assert run_merge(update(1, 10, removed=True)) == []
    assert run_merge(update(2, 5)) == []
    assert run_merge(update(3, 11)) == [(3, "inserted")]
