"""Streams reach the same final state regardless of arrival order, batching and interruptions."""

import os
import shutil
import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from dinescope.errors import SetupError
from dinescope.listings.changes import clean_updates
from dinescope.schema import DELIVERIES, FACT, RAW_LISTINGS, RESTAURANT, UPDATES, ZONES
from dinescope.sources.keyed_table import KeyedTable
from dinescope.sources.tables import read_table, create_local_dataframe
from dinescope.streaming import (
    stream_clean_files,
    stream_clean_updates,
    stream_load_star,
    stream_top_neighbourhoods,
    stream_zone_daily_stats,
)
from dinescope.warehouse import feeding
from dinescope.warehouse.screening import validate_listings
from dinescope.warehouse.star import Star
from dinescope.warehouse.storage import create_star
from tests.building import (
    HEADER,
    RECORD,
    make_fact,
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


class Feed:
    """A source directory that receives shuffled delivery and update rows in two batches."""

    def __init__(self, tables_dir: str, feed_dir: Path):
        self.folder = str(feed_dir)
        for table in (RAW_LISTINGS, ZONES):
            shutil.copytree(
                f"{tables_dir}/{table.name}.parquet", feed_dir / f"{table.name}.parquet"
            )
        self._rows = {}
        for table in (DELIVERIES, UPDATES):
            self._rows[table] = pq.read_table(
                f"{tables_dir}/{table.name}.parquet"
            ).to_pylist()
            Random(1).shuffle(self._rows[table])

    def deliver(self, part: int) -> None:
        write_folder(
            Path(self.folder),
            {t: rows[part::2] for t, rows in self._rows.items()},
            part,
        )


@pytest.fixture
def feed(awkward, tmp_path, settings) -> Feed:
    settings({"spark.sql.shuffle.partitions": "2"})
    return Feed(awkward, tmp_path / "feed")


def test_later_batch_updates_ranking_without_rereading_listings(
    spark, tmp_path, output
):
    listings = [make_listing(listing_id=n, rate="4.0/5") for n in range(12)]
    input_tables = {RAW_LISTINGS: listings, ZONES: [("Harbour", "South")]}
    source = write_folder(
        tmp_path / "source", input_tables | {UPDATES: [update(1, 5, rate="1.0/5")]}
    )
    initial_df = stream_top_neighbourhoods(spark, source, output)
    assert collect_tuples(initial_df) == [("Harbour", "South", 3.75, 12, 120)]

    # Deliberately corrupt the files so that any further read of a listing row would fail.
    for table_name in (RAW_LISTINGS.name, "scraped_contributions"):
        for file in tmp_path.glob(f"*/{table_name}.parquet/*.parquet"):
            file.write_bytes(b"unreadable")
    later_updates = [update(2, 4, rate="5/5"), update(3, 6, listing_id=2, removed=True)]
    location_update = update(4, 6, listing_id=3, location="Hill")
    write_folder(Path(source), {UPDATES: [*later_updates, location_update]}, part=1)
    updated_df = stream_top_neighbourhoods(spark, source, output)
    assert collect_tuples(updated_df) == [("Harbour", "South", 3.7, 10, 100)]


def test_batch_compaction_preserves_surrogate_keys(spark, output, monkeypatch):
    monkeypatch.setattr(feeding, "MERGE_EVERY", 2)
    create_star(spark, output)
    loader = feeding.FeedLoader(spark, output, "update_id")
    zones_df = make_dataframe(spark, ZONES, [])
    for batch_id in range(5):
        names = enumerate(["Place 9", f"Place {9 - batch_id}"], start=2 * batch_id)
        rows = [update(update_id, 1, name=name) for update_id, name in names]
        loader.load(
            validate_listings(
                clean_updates(make_dataframe(spark, UPDATES, rows), zones_df)
            ),
            batch_id,
        )

    expected_members = [
        (batch_id + 1, f"Place {9 - batch_id}") for batch_id in range(5)
    ]
    table_dir = Path(output, f"{RESTAURANT.name}.parquet")
    assert {path.name for path in table_dir.glob("batch=*")} == {
        "batch=feed-0-to-3",
        "batch=feed-4",
    }
    keys_df = Star.read(spark, output).facts.orderBy("id").select(RESTAURANT.key)
    assert [key for (key,) in keys_df.collect()] == [1, 1, 1, 2, 1, 3, 1, 4, 1, 5]

    # Simulate the overlapping partition left behind by an interrupted compaction.
    shutil.copytree(table_dir / "batch=feed-0-to-3", table_dir / "batch=feed-2-to-3")
    assert_same_rows(read_table(spark, output, RESTAURANT), expected_members)


def test_snapshot_can_retain_tombstones(spark, output):
    table = KeyedTable(
        spark, output, "numbers", ["key"], snapshot_every=1, keep_removals=True
    )
    table.create(create_local_dataframe(spark, [(1,), (2,)], "key int"))
    table.apply(
        create_local_dataframe(spark, [(1, True)], "key int, removed boolean"), 1
    )
    assert_same_rows(table.read_with_removals(), [(1, True), (2, False)])
    assert collect_tuples(table.read()) == [(2,)]


def test_stream_rejects_fact_table_from_another_load(spark, awkward, output):
    write_folder(Path(output), {FACT: [make_fact(id=1)]})
    with pytest.raises(SetupError, match="another load"):
        stream_load_star(spark, awkward, output)


def test_streams_quarantine_invalid_input_exactly_once(spark, awkward, output):
    stream_clean_files(spark, awkward, output)
    unreadable_files = run_specification(awkward, "file_delivery_audit").filter(
        "status != 'ok'"
    )
    expected = unreadable_files.select("file_id, file_name, status").fetchall()
    assert_same_rows(read_table(spark, output, "rejected_files"), expected)

    stream_clean_updates(spark, awkward, output)
    rejected_df = read_table(spark, output, "rejected_updates").select("update_id")
    assert_matches_sql(rejected_df, run_specification(awkward, "unusable_updates"))


def test_incoming_files_are_cleaned_regardless_of_modification_time(
    spark, awkward, tmp_path, output
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def run_stream_and_collect_names() -> list[str]:
        cleaned_df = stream_clean_files(spark, str(landing_dir), output, zones=awkward)
        return sorted(row.name for row in cleaned_df.collect())

    assert run_stream_and_collect_names() == []
    (landing_dir / "monday.csv").write_text(f"{HEADER}\n{RECORD}")
    assert run_stream_and_collect_names() == ["Fig Tree"]
    (landing_dir / "tuesday.csv").write_text(f"{HEADER}\n{RECORD}\nOld {RECORD}")
    os.utime(landing_dir / "tuesday.csv", (1_000_000, 1_000_000))
    assert run_stream_and_collect_names() == ["Fig Tree", "Old Fig Tree"]


def test_keyed_table_matches_reference_dict_and_prunes_only_its_own_old_versions(
    spark, output
):
    rng, expected = Random(2), {0: -1}
    creator, table = (
        KeyedTable(spark, output, "numbers", ["key"], 3) for _ in range(2)
    )
    creator.create(
        create_local_dataframe(spark, [(0, -1), (None, -1)], "key int, value int")
    )
    for version in range(1, 8):
        changes = [
            (key, version, rng.random() < 0.4) for key in rng.sample(range(6), 3)
        ]
        for _ in range(2):
            table.apply(
                create_local_dataframe(
                    spark, changes, "key int, value int, removed boolean"
                ),
                version,
            )
        for key, value, removed in changes:
            expected[key] = None if removed else value
        active_rows = [row for row in expected.items() if row[1] is not None]
        assert_same_rows(table.read(), [*active_rows, (None, -1)])

    retained_versions = [
        path.name for path in (Path(output) / "numbers.versions").iterdir()
    ]
    assert sorted(retained_versions) == [
        *(f"changes-{n}" for n in "34567"),
        *(f"snapshot-{n}" for n in "036"),
    ]
