"""Tests for locating malformed CSV records. All malformed files are synthetic test data."""

from pathlib import Path
from random import Random

import pytest

from dinescope.errors import MissingInputError, SchemaError
from dinescope.plans.scrape import (
    clean_listings,
    locate_malformed_records,
    profile_raw_listings,
)
from dinescope.schema import DELIVERIES
from dinescope.sources import csv_chunks
from tests.building import HEADER, RECORD, make_delivery, write_folder
from tests.comparing import assert_same_rows, run_specification


def reference_faults(text: str) -> list[tuple]:
    """Scan CSV text character by character for malformed records.

    Return (record index, line number, error type, expected field count, actual field count) tuples.
    """
    start_lines = []
    field_counts = []
    line_number = 1
    state = "line start"
    for char in text.replace("\r\n", "\n"):
        if state == "line start" and char != "\n":
            start_lines.append(line_number)
            field_counts.append(1)
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char == '"' and state != "plain":
            state = "quoted"
        elif char == ",":
            field_counts[-1] += 1
            state = "field start"
        else:
            state = "line start" if char == "\n" else "plain"
        line_number += char == "\n"

    errors = []
    for record_index, (start_line, field_count) in enumerate(
        zip(start_lines, field_counts, strict=True)
    ):
        if state == "quoted" and record_index == len(field_counts) - 1:
            errors.append((record_index, start_line, "open_quote", None, None))
        elif field_count > field_counts[0]:
            errors.append(
                (record_index, start_line, "long_record", field_counts[0], field_count)
            )
    return errors


def test_each_malformed_record_is_reported_once_per_delivery(spark, tmp_path):
    csv_with_bom = '\N{ZERO WIDTH NO-BREAK SPACE}\n"a",b\r\n"x\ny",1,\n\r\nshort\rone\n1,2,3,4\n\n"cut\n'
    files = [
        make_delivery(1, csv_with_bom, "resent.csv"),
        make_delivery(2, 'a,b\n"x"y,5" pizza\n', "resent.csv"),
        make_delivery(3, '\n\na,"b\n1,2,3'),
        make_delivery(4, '"'),
        make_delivery(5, None),
        make_delivery(6, ""),
    ]
    log_dir = write_folder(tmp_path, {DELIVERIES: files * 2})
    assert_same_rows(
        locate_malformed_records(spark, log_dir).drop("file_name"),
        [
            (1, 1, 3, "long_record", 2, 3),
            (1, 3, 7, "long_record", 2, 4),
            (1, 4, 9, "open_quote", None, None),
            (3, 0, 3, "open_quote", None, None),
            (4, 0, 1, "open_quote", None, None),
        ],
    )


@pytest.mark.usefixtures("tiny_chunks", "as_if_large")
def test_malformed_records_match_reference_on_random_input(spark, tmp_path):
    rng = Random(6)
    fragments = ['"', '"', ',"', ",", ",", "\n", "\n", "\n", "\r\n", "\r", " ", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    files = [make_delivery(file_id, text) for file_id, text in enumerate(texts)]
    log_dir = write_folder(tmp_path / "log", {DELIVERIES: files})
    (tmp_path / "inbox").mkdir()
    for file in files:
        (tmp_path / "inbox" / file["file_name"]).write_bytes(file["content"].encode())

    expected = [
        (f["file_name"], *error)
        for f in files
        for error in reference_faults(f["content"])
    ]
    assert len(expected) > 200
    for source in (log_dir, str(tmp_path / "inbox")):
        assert_same_rows(
            locate_malformed_records(spark, source).drop("file_id"), expected
        )
    sql_rows = run_specification(log_dir, "locate_malformed_records").fetchall()
    assert_same_rows([row[1:] for row in sql_rows], expected)


@pytest.mark.usefixtures("tiny_chunks")
def test_record_and_line_numbers_continue_across_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 2000)
    records = (f'"Place\n{n}",Yes{"," * (n % 700 < 2)}\r\n\n' for n in range(5000))
    text = "\n" * 500 + "name,online\n" + "".join(records) + '"cut' + "\na,b,c" * 1000
    (tmp_path / "scrape.csv").write_bytes(text.encode())
    log_dir = write_folder(
        tmp_path / "log", {DELIVERIES: [make_delivery(1, text, "scrape.csv")]}
    )

    expected = [("scrape.csv", *error) for error in reference_faults(text)]
    for source in (log_dir, str(tmp_path / "scrape.csv")):
        assert_same_rows(
            locate_malformed_records(spark, source).drop("file_id"), expected
        )


def test_missing_or_non_utf8_input_raises(spark, tmp_path):
    for missing_path in (tmp_path, tmp_path / "absent.csv"):
        with pytest.raises(MissingInputError, match=missing_path.name):
            locate_malformed_records(spark, str(missing_path))
    (tmp_path / "latin.csv").write_bytes("name\nCafé\n".encode("latin-1"))
    with pytest.raises(SchemaError, match="latin.csv .* not_utf8"):
        locate_malformed_records(spark, str(tmp_path))


def test_malformed_record_fails_profiling_and_cleaning_before_write(
    spark, tmp_path, awkward, output
):
    scrape_path = tmp_path / "scrape.csv"
    scrape_path.write_text(f"{HEADER}\n\n{RECORD}\n{RECORD},extra\n")
    expected_message = "scrape.csv, line 4: long_record"
    with pytest.raises(SchemaError, match=expected_message):
        profile_raw_listings(spark, awkward, gate=str(scrape_path))
    with pytest.raises(SchemaError, match=expected_message):
        clean_listings(spark, awkward, output, gate=str(scrape_path))
    with pytest.raises(SchemaError, match=expected_message):
        clean_listings(spark, str(scrape_path), output, zones=awkward)
    assert not Path(output).exists()

    scrape_path.write_text(f"{HEADER}\n{RECORD}\nshort\n")
    assert not clean_listings(spark, awkward, output, gate=str(scrape_path)).isEmpty()
