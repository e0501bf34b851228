"""Tests for creating, loading, validating, repairing and exporting the star schema."""

from pathlib import Path

import pytest
from dinescope.errors import ConstraintError, SetupError
from dinescope.plans import loads
from dinescope.plans.dashboard import dashboard_dataset
from dinescope.plans.scrape import publish_cleaned_listings
from dinescope.schema import DIMENSIONS, FACT, LOCATION, RAW_LISTINGS, RESTAURANT, ZONES
from dinescope.sources import tables
from dinescope.sources.csv_files import read_cleaned_csv
from dinescope.sources.files import publish_folder
from dinescope.sources.tables import read_table, write_table
from dinescope.warehouse import layout
from dinescope.warehouse.members import get_stored_members
from dinescope.warehouse.star import Star
from tests.building import make_fact, make_listing, build_warehouse_tables, write_folder
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_specification,
    collect_tuples,
)
from tests.stopping import Stopped, stop_while_writing


@pytest.fixture
def scrape(tmp_path) -> str:
    """Write a two-fact warehouse and three listings: valid, missing location and missing name."""
    rows = [
        make_listing(rate="3.75/5", approx_cost="800.50", cuisines="N/A"),
        make_listing(name="Plum Tree", location=None),
        make_listing(name=None, rate="100/5"),
    ]
    input_tables = {
        RAW_LISTINGS: rows,
        ZONES: [("Harbour", "South")],
        **build_warehouse_tables([make_fact(), make_fact()]),
    }
    return write_folder(tmp_path / "scrape", input_tables)


def test_reset_creates_empty_tables_with_constraints_and_preserves_other_tables(
    spark, scrape, output
):
    write_folder(Path(output), {FACT: [make_fact(id=1)], ZONES: [("Harbour", "South")]})
    schema_df = loads.reset_star_schema(spark, scrape, output)

    columns = {row.column_name: tuple(row)[2:] for row in schema_df.collect()}
    assert columns["name"] == (2, "string", True, 255, 0)
    assert columns["cuisine_category"] == (3, "string", False, 50, 0)
    assert columns["id"] == (1, "bigint", True, None, 0)
    assert columns["rating"] == (6, "decimal(3,1)", False, None, 0)
    assert schema_df.count() == 20
    assert_same_rows(loads.reset_star_schema(spark, scrape), schema_df)
    assert read_table(spark, output, ZONES).count() == 1
    assert read_table(spark, scrape, FACT).count() == 2


def test_job_refuses_to_overwrite_its_source(spark, scrape):
    with pytest.raises(SetupError):
        loads.reset_star_schema(spark, scrape, f"file://{scrape}/../scrape/")


def test_load_from_published_listings_replaces_interrupted_load(
    spark, scrape, tmp_path, output
):
    with stop_while_writing(f"{FACT.name}.parquet/batch="), pytest.raises(Stopped):
        loads.load_star_schema(spark, scrape, output)
    lake_dir = str(tmp_path / "lake")
    publish_cleaned_listings(spark, scrape, lake_dir)
    facts_df = loads.load_star_schema(spark, lake_dir, output, cleaned=True)

    expected_row = (
        "Fig Tree",
        "Harbour",
        "South",
        None,
        "Cafe",
        3.8,
        10,
        801,
        True,
        False,
    )
    assert collect_tuples(facts_df.drop("id")) == [expected_row]
    assert_same_rows(
        read_table(spark, output, RESTAURANT), [(1, "Fig Tree"), (2, "Plum Tree")]
    )
    violated_rules = sorted(
        row.rule for row in read_table(spark, output, "rejected_listings").collect()
    )
    assert violated_rules == ["location_missing", "name_missing", "rating_out_of_range"]
    assert spark.read.parquet(f"{output}/{FACT.name}.parquet").count() == 1


def test_strict_load_fails_before_modifying_warehouse(spark, scrape, output):
    write_folder(Path(output), build_warehouse_tables([make_fact()]))
    with pytest.raises(
        ConstraintError, match=r"name_missing \(1 rows\), rating_out_of_range"
    ):
        loads.load_star_schema(spark, scrape, output, strict=True)
    assert read_table(spark, output, FACT).count() == 1


@pytest.mark.parametrize("stops_in", [RESTAURANT.name, FACT.name])
def test_interrupted_append_resumes_without_duplicates(spark, scrape, output, stops_in):
    with stop_while_writing(f"{stops_in}.parquet/batch=march"), pytest.raises(Stopped):
        loads.append_star_load(spark, scrape, output, batch="march")
    counts_df = loads.append_star_load(spark, scrape, output, batch="march")

    assert_matches_sql(counts_df, run_specification(scrape, "append_star_load"))
    appended_df = (
        Star.read(spark, output).wide(RESTAURANT.key, LOCATION.key).filter("id > 2")
    )
    assert collect_tuples(appended_df.select("name", RESTAURANT.key, LOCATION.key)) == [
        ("Fig Tree", 100, 100)
    ]


def test_interrupted_append_blocks_other_batches_and_resumes_from_fresh_download(
    spark, scrape, output
):
    with stop_while_writing(f"{RESTAURANT.name}.parquet/batch=scrape"), pytest.raises(
        Stopped
    ):
        loads.append_star_load(spark, scrape, output)
    with pytest.raises(SetupError, match="cut short"):
        loads.append_star_load(spark, scrape, output, batch="another")
    download_path = Path(scrape, f"{RAW_LISTINGS.name}.parquet", "part-0.parquet")
    download_path.rename(download_path.with_name("again.parquet")).touch()
    counts_df = loads.append_star_load(spark, scrape, output)
    assert_matches_sql(counts_df, run_specification(scrape, "append_star_load"))


def test_interrupted_reload_is_atomic_for_readers(spark, scrape, output, monkeypatch):
    def read_restaurant_names() -> list[str]:
        return [row.name for row in Star.read(spark, output).wide().collect()]

    def publish_with_interruption(session, source: str, target: str) -> None:
        if target == f"{output}/{RESTAURANT.name}.parquet":
            raise Stopped(target)
        publish_folder(session, source, target)

    write_folder(Path(output), build_warehouse_tables([make_fact(), make_fact()]))
    with stop_while_writing(f"{FACT.name}.parquet/batch="), pytest.raises(Stopped):
        loads.load_star_schema(spark, scrape, output)
    assert read_restaurant_names() == ["Place 01", "Place 01"]

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(tables, "publish_folder", publish_with_interruption)
        loads.load_star_schema(spark, scrape, output)
    assert read_restaurant_names() == ["Fig Tree"]
    tables.finish_replacement(spark, output)
    assert read_restaurant_names() == ["Fig Tree"]
    assert spark.read.parquet(f"{output}/_replaced/*/{FACT.name}.parquet").count() == 2


def test_upsert_applies_corrected_zone(spark, scrape, output):
    loads.upsert_dimensions(spark, scrape, output)
    write_folder(Path(scrape), {ZONES: [("Harbour", "West")]})
    changed_df = loads.upsert_dimensions(spark, scrape, output).filter(
        "action != 'kept'"
    )
    assert collect_tuples(changed_df) == [
        (LOCATION.name, "Harbour", 100, "West", "updated", 100)
    ]


def test_append_to_existing_warehouse_does_not_copy_source_warehouse(
    spark, scrape, output
):
    loads.load_star_schema(spark, scrape, output)
    counts = {
        row[0]: row[1:]
        for row in loads.append_star_load(spark, scrape, output).collect()
    }
    assert (counts[FACT.name], counts[RESTAURANT.name]) == ((1, 1, 2, 2), (2, 2, 4, 4))


def test_append_rejects_single_file_table(spark, scrape, tmp_path):
    (tmp_path / f"{FACT.name}.parquet").touch()
    with pytest.raises(SetupError, match="single file"):
        loads.append_star_load(spark, scrape, str(tmp_path))


def test_append_loads_changed_scrape_and_skips_unchanged_scrape(spark, scrape, output):
    def append_and_count_facts() -> int:
        loads.append_star_load(spark, scrape, output)
        return read_table(spark, output, FACT).count()

    assert (append_and_count_facts(), append_and_count_facts()) == (3, 3)
    write_folder(Path(scrape), {RAW_LISTINGS: [make_listing(name="Pear Tree")]})
    assert append_and_count_facts() == 4


def test_interrupted_refresh_can_be_rerun(spark, awkward, output):
    with stop_while_writing(f"{RESTAURANT.name}.parquet/batch="), pytest.raises(
        Stopped
    ):
        loads.refresh_warehouse_from_files(spark, awkward, output)
    summary_df = loads.refresh_warehouse_from_files(spark, awkward, output)

    assert_matches_sql(
        summary_df, run_specification(awkward, "refresh_warehouse_from_files")
    )
    counts = dict(
        collect_tuples(read_table(spark, output, "stage_counts").drop("stage"))
    )
    assert counts["raw_listings"] == len(
        run_specification(awkward, "ingest_listing_files").fetchall()
    )
    assert (
        counts["cleaned_listings"] == read_cleaned_csv(spark, f"{output}/lake").count()
    )
    assert counts[FACT.name] == sum(row.listings for row in summary_df.collect()) > 0


def test_dimension_ids_are_sequential_from_one(spark, awkward):
    members_df = loads.build_dimensions(spark, awkward)
    assert_matches_sql(
        members_df.drop("member_id"), run_specification(awkward, "incoming_members")
    )
    rows = members_df.collect()
    for dimension in DIMENSIONS:
        ids = sorted(row.member_id for row in rows if row.dimension == dimension.name)
        assert ids == list(range(1, len(ids) + 1))


@pytest.mark.parametrize(
    ("tables_fixture", "stops_in"),
    [("sample", "member_merges"), ("awkward", RESTAURANT.name)],
)
def test_upsert_preserves_ids_after_interruption_and_is_idempotent(
    spark, request, output, tables_fixture, stops_in
):
    source = request.getfixturevalue(tables_fixture)
    existing_members = collect_tuples(get_stored_members(Star.read(spark, source)))
    incoming_zones = {
        (dim, member): zone
        for dim, member, zone in run_specification(
            source, "incoming_members"
        ).fetchall()
    }
    expected = [
        (dim, member, member_id, new_zone, "kept" if new_zone == zone else "updated")
        for dim, member, zone, member_id in existing_members
        for new_zone in [incoming_zones.get((dim, member), zone)]
    ]
    new_member_keys = incoming_zones.keys() - {row[:2] for row in existing_members}
    expected += [
        (*key, None, incoming_zones[key], "inserted") for key in new_member_keys
    ]

    with stop_while_writing(f"{stops_in}.parquet/batch=merge"), pytest.raises(Stopped):
        loads.upsert_dimensions(spark, source, output)
    merged_df = loads.upsert_dimensions(spark, source, output)
    assert_same_rows(merged_df.drop("member_id"), expected)
    rows = merged_df.collect()
    max_ids = {
        dim.name: max(row[3] for row in existing_members if row[0] == dim.name)
        for dim in DIMENSIONS
    }
    assert all(
        r.member_id == r.old_id or r.member_id > max_ids[r.dimension] for r in rows
    )
    assert len({(row.dimension, row.member_id) for row in rows}) == len(rows)

    rerun_df = loads.upsert_dimensions(spark, source, output, batch="again")
    unchanged_rows = [
        (r.dimension, r.member, r.member_id, r.zone, "kept", r.member_id) for r in rows
    ]
    assert_same_rows(rerun_df, unchanged_rows)


@pytest.mark.parametrize("zone", ["South", "", "a/b=c%"])
def test_dashboard_read_scans_only_requested_zone_partition(
    spark, awkward, output, zone
):
    dashboard_dataset(spark, awkward, output)
    all_rows = collect_tuples(dashboard_dataset(spark, awkward, output))
    # Deliberately corrupt another zone's partition so the read fails if it opens those files.
    for path in Path(output).glob("*/zone_folder=East/*.parquet"):
        path.write_text("not Parquet")
    zone_df = layout.read_dashboard_listings(spark, output, zone)
    assert_same_rows(zone_df, [row for row in all_rows if row[3] == zone])
    assert zone_df.count() > 0
