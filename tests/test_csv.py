"""Tests for reading and writing CSV. All malformed files are synthetic test data."""

import gzip
import re
from random import Random

import pytest

from dinescope.errors import ConstraintError, MissingInputError, SchemaError
from dinescope.functions.text import MISSING_MARKERS
from dinescope.plans.scrape import (
    clean_listings,
    file_delivery_audit,
    ingest_listing_files,
)
from dinescope.schema import CLEANED_LISTINGS, DELIVERIES
from dinescope.sources import csv_chunks, deliveries
from dinescope.sources.csv_files import (
    publish_cleaned_csv,
    read_cleaned_csv,
    read_raw_csv,
)
from dinescope.sources.scrape import read_listings, read_zones
from dinescope.sources.tables import read_table
from tests.building import HEADER, RECORD, make_delivery, make_dataframe
from tests.comparing import assert_same_rows, collect_tuples

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_by_hand(text: str) -> list[list[str]] | None:
    """Parse CSV text into records character by character, returning None for an unclosed quote."""
    records = []
    fields = [""]
    state = "line start"
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        if state == "quoted" and pair == '""':
            fields[-1] += '"'
            pos += 1
        elif state == "quoted":
            fields[-1] += char.strip('"')
            state = "plain" if char == '"' else "quoted"
        elif char == "\n":
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        elif char == ",":
            fields, state = [*fields, ""], "field start"
        elif char == '"' and state != "plain":
            state = "quoted"
        elif pair != "\r\n":
            fields[-1] += char
            state = "plain"
        pos += 1
    return (
        None
        if state == "quoted"
        else records + ([] if state == "line start" else [fields])
    )


def test_parser_matches_reference_on_random_input(spark):
    rng = Random(3)
    fragments = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "a",
        "NA",
        "\x85",
        ",,,,",
    ]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    files = [
        make_delivery(file_id, f"{HEADER}\n{body}")
        for file_id, body in enumerate(bodies)
    ]
    parsed_df = deliveries.parse_deliveries(make_dataframe(spark, DELIVERIES, files))

    expected = []
    for file_id, records in enumerate(map(split_by_hand, bodies)):
        if records is None or any(len(record) > 9 for record in records):
            expected.append(
                (file_id, "long_record" if records else "open_quote", *[None] * 4)
            )
            continue
        for record in records:
            values = [
                None if field in MISSING_MARKERS else field
                for field in record + [""] * 3
            ]
            expected.append((file_id, "ok", *values[:4]))
    actual_df = parsed_df.select(
        "file_id", "status", "name", "online_order", "book_table", "rate"
    )
    assert_same_rows(actual_df, expected)


def test_audit_reports_first_applicable_rejection_reason(spark):
    files = [
        make_delivery(1, None),
        make_delivery(2, f"{BYTE_ORDER_MARK}\r\n\n"),
        make_delivery(3, 'name\n"cut""'),
        make_delivery(4, "name,rate\na,b,c"),
        make_delivery(5, f"{HEADER}\n{RECORD},extra"),
        make_delivery(6, HEADER, "resent.csv"),
        make_delivery(
            7, f'{BYTE_ORDER_MARK}\n{HEADER}\r\n\r\n{RECORD}\r\n"a\nb"', "resent.csv"
        ),
    ]
    audit_df = deliveries.audit_deliveries(
        make_dataframe(spark, DELIVERIES, files + files[-1:])
    )
    assert collect_tuples(audit_df.orderBy("file_id").drop("file_id", "file_name")) == [
        (False, "empty", None, None),
        (False, "empty", None, None),
        (False, "open_quote", None, None),
        (False, "missing_column", None, None),
        (False, "long_record", None, None),
        (True, "ok", 0, 0),
        (False, "ok", 2, 1),
    ]


def test_field_with_many_quotes_does_not_overflow_stack(spark):
    content = HEADER + '\n"' + 'a""\n' * 300_000 + '"'
    parsed_df = deliveries.parse_deliveries(
        make_dataframe(spark, DELIVERIES, [make_delivery(1, content)])
    )
    assert parsed_df.first().name == 'a"\n' * 300_000


@pytest.mark.usefixtures("as_if_large")
def test_large_file_is_parsed_in_parallel_and_rejected_for_malformed_last_line(spark):
    names = [f"Place\n{number}" for number in range(9000)]
    content = "\n" * 500 + HEADER + "".join(f'\r\n"{name}",Yes\n' for name in names)
    files = [
        make_delivery(1, content),
        make_delivery(2, content + f"{RECORD},"),
        make_delivery(3, content + '"'),
    ]
    parsed_df = deliveries.parse_deliveries(make_dataframe(spark, DELIVERIES, files))
    rows = parsed_df.selectExpr(
        "status", "name", "spark_partition_id() AS task"
    ).collect()

    expected = [("ok", name) for name in names] + [
        ("long_record", None),
        ("open_quote", None),
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert len({row.task for row in rows}) == 4


def test_ingestion_is_idempotent_and_records_rejected_files(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    reordered_csv = "\n".join(
        ",".join(line.split(",")[::-1]) for line in (HEADER, RECORD)
    )
    (input_dir / "a b.csv").write_text(f"{HEADER}\n{RECORD}\n")
    (input_dir / "c+d.csv").write_text(reordered_csv)
    (input_dir / "cut.csv").write_text(f'{HEADER}\n"Fig')
    (input_dir / "blank.csv").write_text("\n")
    (input_dir / "no bytes.csv").write_text("")

    ingest_listing_files(spark, str(input_dir), output)
    ingested_df = ingest_listing_files(spark, str(input_dir), output)

    assert_same_rows(
        ingested_df.select("file_name", "name", "votes", "approx_cost", "phone"),
        [(name, "Fig Tree", 10, "800", None) for name in ("a b.csv", "c+d.csv")],
    )
    rejected_df = read_table(spark, output, "rejected_files").select(
        "file_name", "reason"
    )
    reasons = {"cut.csv": "open_quote", "blank.csv": "empty", "no bytes.csv": "empty"}
    assert_same_rows(rejected_df, reasons.items())


MALFORMED_FILES = {
    "not_utf8": "\n".join([HEADER, *["Café"] * 100, f"{RECORD},extra", RECORD]).encode(
        "latin-1"
    ),
    "open_quote": "\n".join(
        [HEADER, *[RECORD] * 10, f'"{RECORD}', *[RECORD] * 900]
    ).encode(),
    "long_record": f"{HEADER}\n{RECORD}\nFig, Tree{RECORD[8:]}\n{RECORD}\n".encode(),
}


@pytest.mark.parametrize("fault", MALFORMED_FILES)
def test_malformed_file_is_not_partially_loaded(spark, tmp_path, fault):
    (tmp_path / "scrape.csv").write_bytes(MALFORMED_FILES[fault])
    with pytest.raises(SchemaError, match=fault):
        read_raw_csv(spark, str(tmp_path / "scrape.csv"))
    deliveries_df = spark.read.load(str(tmp_path), "binaryFile").selectExpr(
        "1L AS file_id", "path AS file_name", "string(content) AS content"
    )
    assert collect_tuples(
        deliveries.parse_deliveries(deliveries_df).select("status")
    ) == [(fault,)]


def test_audit_covers_all_files_recursively(spark, tmp_path):
    valid_csv = f"{HEADER}\n{RECORD}\nshort\n".encode()
    files = {
        "a.csv": valid_csv,
        "B.CSV": valid_csv,
        "d.csv.gz": gzip.compress(valid_csv),
        "day 2/a.csv": valid_csv,
    }
    (tmp_path / "day 2").mkdir()
    for name, content in (files | MALFORMED_FILES | {"notes.txt": b"hello"}).items():
        (tmp_path / name).write_bytes(content)
    expected = [(name, "ok", 2, 1) for name in files] + [
        (f, f, None, None) for f in MALFORMED_FILES
    ]
    audit_df = file_delivery_audit(spark, str(tmp_path)).drop("file_id", "superseded")
    assert_same_rows(audit_df, [*expected, ("notes.txt", "missing_column", None, None)])


@pytest.mark.usefixtures("tiny_chunks")
def test_chunked_read_matches_whole_file_read_on_random_input(spark, tmp_path):
    rng = Random(4)
    fragments = ['"', '"', ',"', ",", "\n", "\n", "\n", "\r\n", "\ra", " ", "é", "NA"]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    files = [
        make_delivery(n, "\n" * (n % 20) + f"{HEADER}\n{body}")
        for n, body in enumerate(bodies)
    ]
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["content"].encode())

    unchunked_df = deliveries.parse_deliveries(make_dataframe(spark, DELIVERIES, files))
    records_df, rejected_df = deliveries.read_latest(spark, str(tmp_path))
    assert_same_rows(records_df, deliveries.get_accepted_records(unchunked_df))
    assert_same_rows(
        rejected_df.drop("file_id"),
        deliveries.rejected_files(unchunked_df).drop("file_id"),
    )


@pytest.mark.usefixtures("tiny_chunks")
def test_single_multiline_csv_is_read_in_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 2000)
    names = [f'Place "{number}",\n\nfloor' for number in range(4000)] + [
        "long\n" * 2000
    ]
    escaped_names = (name.replace('"', '""') for name in names)
    (tmp_path / "scrape.csv").write_text(
        HEADER + "".join(f'\n"{name}",Yes' for name in escaped_names)
    )
    raw_df = read_raw_csv(spark, str(tmp_path / "scrape.csv"))
    actual, partition_ids = zip(
        *raw_df.selectExpr("name", "spark_partition_id()").collect(), strict=True
    )
    assert sorted(actual) == sorted(names)
    assert len(set(partition_ids)) > 2


def test_audit_does_not_shuffle_file_content(spark, sample):
    plan = (
        file_delivery_audit(spark, sample)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffles = re.findall(r"Exchange hashpartitioning.*", plan)
    assert shuffles and not re.search("text|content", "".join(shuffles))


def test_input_file_name_column_is_preserved(spark, tmp_path, awkward, output):
    (tmp_path / "scrape.csv").write_text(
        f"{HEADER},file_name\n{RECORD},a\n{RECORD},b\n"
    )
    cleaned_df = clean_listings(spark, str(tmp_path / "scrape.csv"), output, awkward)
    assert sorted(row.file_name for row in cleaned_df.collect()) == ["a", "b"]


def test_published_csv_round_trips(spark, output):
    rng = Random(5)
    fragments = [*'",\\\n\r\t #a\x00\x85', "\r\n", BYTE_ORDER_MARK, "\N{STEAMING BOWL}"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(3000)]
    rows = [
        {
            "listing_id": listing_id,
            "name": name,
            "primary_cuisine": name[::-1],
            "online_order": False,
        }
        for listing_id, name in enumerate([*texts, "x" * 2_000_000])
    ]
    rows += [{"rate": 1e-7, "approx_cost_for_two": 9e9, "votes": -1}, {}, {}]
    cleaned_df = make_dataframe(spark, CLEANED_LISTINGS, rows)

    publish_cleaned_csv(cleaned_df.limit(3), output)
    publish_cleaned_csv(cleaned_df, output)

    assert_same_rows(read_cleaned_csv(spark, output), cleaned_df)


def test_reads_cleaned_csv_written_by_other_tools(spark, tmp_path):
    content = "name,online_order,approx_cost_for_two,votes\nN/A,True,800.0,7.0\nb,false,800,7\n"
    (tmp_path / "cleaned_listings.csv").write_text(content)
    assert collect_tuples(read_cleaned_csv(spark, str(tmp_path))) == [
        (None, True, 800.0, 7),
        ("b", False, 800.0, 7),
    ]


def test_cleans_single_csv_with_csv_zone_lookup(spark, tmp_path, output):
    scrape_path = tmp_path / "scrape.csv"
    zones_path = tmp_path / "zones.csv"
    scrape_path.write_text(f'{HEADER},listed_in(city)\n{RECORD},"a ""b"",\nc"\n')
    zones_path.write_text('location,zone\n"Mill, Upper",East\nHarbour,South\n')

    assert read_raw_csv(spark, str(scrape_path)).first().votes == 10
    cleaned_row = clean_listings(
        spark, str(scrape_path), output, str(zones_path)
    ).first()
    assert (cleaned_row.zone, cleaned_row["listed_in(city)"]) == ("South", 'a "b",\nc')


def test_reads_spreadsheet_exports_with_bom_and_crlf(spark, tmp_path):
    scrape_path = tmp_path / "scrape.csv"
    zones_path = tmp_path / "zones.csv"
    scrape_path.write_bytes(
        f'{BYTE_ORDER_MARK}"name"{HEADER[4:]}\r\n{RECORD}\r\n'.encode()
    )
    zones_path.write_bytes(
        f"{BYTE_ORDER_MARK}location,zone\r\nHarbour,South\r\n".encode()
    )
    listings_df = read_listings(spark, str(scrape_path))
    assert collect_tuples(listings_df.select("name", "approx_cost")) == [
        ("Fig Tree", "800")
    ]
    assert collect_tuples(read_zones(spark, str(zones_path))) == [("Harbour", "South")]


def test_rejects_zone_lookup_with_duplicate_location(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("location,zone\nHarbour,East\nHarbour,South\n")
    with pytest.raises(ConstraintError, match="Harbour"):
        read_zones(spark, str(tmp_path / "zones.csv"))


def test_rejects_csv_missing_required_column(spark, tmp_path):
    (tmp_path / "scrape.csv").write_text(HEADER.replace("rate,", ""))
    with pytest.raises(SchemaError, match="columns rate$"):
        read_listings(spark, str(tmp_path / "scrape.csv"))


@pytest.mark.parametrize(
    "read", [ingest_listing_files, read_listings, read_cleaned_csv]
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match=tmp_path.name):
        read(spark, str(tmp_path))
