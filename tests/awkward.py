"""Small synthetic tables sampled from edge-case and deliberately malformed values."""

import csv
import io
from pathlib import Path
from random import Random

from dinescope import schema
from tests.building import make_timestamp, make_delivery, make_fact, write_folder

NAMES = [
    "Fig Tree",
    "fig tree",
    " Fig\N{NO-BREAK SPACE} Tree\t",
    "Fig Tree ",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "CAFE\N{COMBINING ACUTE ACCENT}",
    'The "Corner", \\',
    "Bowl \N{STEAMING BOWL}",
    "Bowl \N{FULLWIDTH LATIN SMALL LETTER A}",
    "\N{STEAMING BOWL}" * 255,
    "n" * 256,
    "N/A",
    " ",
    "",
    None,
]
AREAS = [
    f"{word} {suffix}"
    for word in ("Mill", "Hill", "Quay", "\xc9cluse")
    for suffix in "ABC"
]
LOCATIONS = [
    *AREAS,
    *AREAS[:2] * 5,
    "mill a ",
    "Mil A",
    "Qy C",
    "x",
    "l" * 101,
    "null",
    "",
    None,
]
TYPES = [
    "Counter Meals",
    "Family Table",
    "counter meals",
    "Bar, Pub",
    "t" * 101,
    "None",
    "",
    None,
]
CUISINES = [
    "Thai",
    "Thai, Lao",
    "Lao,Thai , Thai",
    "\tthai\N{NO-BREAK SPACE},Greek,Lao",
    ", Greek",
    "N/A, Lao",
    "c" * 101,
    " , ",
    "",
    None,
]
RATES = [
    *(
        "4.1/5",
        "4.1 /5",
        "4.1",
        "3.75/5",
        "4.35/5",
        "2/5",
        "5/5",
        ".5",
        "3.",
        "+3e0",
        "0",
        "-0",
    ),
    *("\t3.9/5\N{NO-BREAK SPACE}", "4/50", "99.94", "99.95", "-1.25", "1e300", "1e999"),
    *(
        "NEW",
        "-",
        "3.1d",
        "nan",
        "inf",
        "4,1/5",
        "7/10",
        "0x1p2",
        "\N{FULLWIDTH DIGIT FOUR}",
        "",
    ),
    None,
]
COSTS = [
    *("800", "800.0", "1,200", "1.2e3", " 300 ", "800.50", "-2.5", "2,147,483,647.4"),
    *("2147483647.5", "9,000,000,000", "1_000", "300-400", "free", "", None),
]
FLAGS = ["Yes", "Yes", "No", "No", "yes", "Yes ", "", None]
FREE_TEXTS = [
    "[]",
    '["a, ""b""\r\nc"]',
    "line\nbreak\r",
    "ends in \\",
    "#1",
    " ",
    "",
    None,
]
ZONE_NAMES = ["South", "East", "North", "Other", "south", "", "a/b=c%", "z" * 51]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all input tables, each split across two files."""
    rng = Random(seed)
    tables = {
        schema.RAW_LISTINGS: _with_near_duplicates(
            rng, [_generate_listing(rng) for _ in range(900)]
        ),
        schema.DELIVERIES: _generate_deliveries(rng),
        schema.UPDATES: _generate_updates(rng),
        schema.ZONES: [
            (area, ZONE_NAMES[n % len(ZONE_NAMES)])
            for n, area in enumerate([*AREAS[:-2], "xy"])
        ],
        **_generate_warehouse(rng),
    }
    write_folder(folder, {table: rows[::2] for table, rows in tables.items()}, part=0)
    return write_folder(
        folder, {table: rows[1::2] for table, rows in tables.items()}, part=1
    )


def _generate_listing(rng: Random) -> dict:
    value_pools = {
        "listing_id": [*range(1, 400), -5, 2**62, *[None] * 20],
        "name": NAMES,
        "address": [*(f"{n} Mill Lane" for n in range(8)), *FREE_TEXTS],
        "online_order": FLAGS,
        "book_table": FLAGS,
        "rate": RATES,
        "votes": [0, 3, 40, 900, -1, 2**31 - 1, None],
        "phone": [*(f"+000 {n}" for n in range(150)), "", None],
        "location": LOCATIONS,
        "rest_type": TYPES,
        "dish_liked": FREE_TEXTS,
        "cuisines": CUISINES,
        "approx_cost": COSTS,
        "reviews_list": FREE_TEXTS,
        "menu_item": FREE_TEXTS,
        "listed_under": ["Doorstep", "NA", None],
    }
    return {name: rng.choice(pool) for name, pool in value_pools.items()}


def _with_near_duplicates(rng: Random, listings: list[dict]) -> list[dict]:
    """Add exact duplicates, and near-duplicates with one column resampled."""
    near_duplicates = [
        row | dict([rng.choice(list(_generate_listing(rng).items()))])
        for row in rng.choices(listings, k=len(listings) // 3)
    ]
    return [*listings, *near_duplicates, *rng.choices(listings, k=len(listings) // 10)]


def _generate_deliveries(rng: Random) -> list[dict]:
    listings = _with_near_duplicates(rng, [_generate_listing(rng) for _ in range(120)])
    files = []
    for file_id in range(1, 41):
        missing_columns = rng.choice([(), (), (), ("phone", "menu_item"), ("rate",)])
        columns = [
            name
            for name in [*schema.RAW_LISTINGS.columns, "extra"]
            if name not in missing_columns
        ]
        rng.shuffle(columns)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(schema.CSV_HEADERS.get(name, name) for name in columns)
        for row in rng.choices(listings, k=rng.choice([0, 3, 12, 30])):
            fields = [row.get(name) for name in columns]
            row_variants = [fields, fields[:9], [], [*fields, 1]]
            writer.writerows(rng.choices(row_variants, [90, 6, 3, 1]))
        csv_text = buffer.getvalue()
        corrupt_variants = [
            "\N{ZERO WIDTH NO-BREAK SPACE}\n" + csv_text,
            csv_text[:-25],
            csv_text + '"cut',
            "",
            None,
        ]
        content = rng.choice([csv_text] * 7 + corrupt_variants)
        files.append(make_delivery(file_id, content, f"file_{rng.randrange(32)}.csv"))
    return files + files[::7]


def _generate_updates(rng: Random) -> list[dict]:
    states = [_generate_listing(rng) for _ in range(60)]
    updates = []
    for update_id in range(1, 701):
        hours = rng.randrange(-24, 24 * 6)
        is_hot_key = rng.random() < 0.5
        ids = [1, 1, 1, *range(2, 12)] if is_hot_key else [*range(600), None]
        updates.append(
            rng.choice(states[:2] if is_hot_key else states)
            | {
                "update_id": update_id,
                "listing_id": rng.choice(ids),
                "scraped_at": rng.choice([make_timestamp(hours)] * 20 + [None]),
                "received_at": make_timestamp(
                    hours + rng.choice([0.1, 24, 24.000001, 200])
                ),
                "removed": rng.choice([False] * 6 + [None, True]),
            }
        )
    return updates + updates[::9]


def _generate_warehouse(rng: Random) -> dict:
    def make_members(values: list) -> list[tuple]:
        non_null = [value for value in values if value is not None]
        return list(enumerate([*non_null, *non_null[:2]], start=1))

    def sample_foreign_key(rows: list[tuple]) -> int | None:
        return rng.choice(
            [1] * (len(rows) // 2) + [row[0] for row in rows[:-1]] + [999, None]
        )

    dimensions = {
        schema.RESTAURANT: [(2**40, "Far Out"), *make_members(NAMES)],
        schema.LOCATION: [
            (n, area, ZONE_NAMES[n % len(ZONE_NAMES)])
            for n, area in make_members(LOCATIONS + AREAS)
        ],
        schema.CUISINE: make_members(["Thai", "thai", "Lao", "Greek", "", "c" * 101]),
        schema.RESTAURANT_TYPE: make_members(TYPES),
    }
    facts = []
    for i in range(-5, 1200):
        row = make_fact(
            rng.choice(
                [2.5, 3.0, 3.7, 3.8, 4.1, 4.9, 5.0, 0.0] * 6 + [40.0, -1.5, *[None] * 9]
            ),
            id=i * 2**33 + i % 7,
            votes=rng.choice([*range(30), 70_000, 140_000, -3, 2**31 - 1, None]),
            avg_cost_for_two=rng.choice(
                [200, 500, 500, 500, 801, 100_000, -(2**31), 0, None]
            ),
            online_order_flag=rng.choice([True, False, None]),
            book_table_flag=rng.choice([True, False, None]),
            **{
                dimension.key: sample_foreign_key(rows)
                for dimension, rows in dimensions.items()
            },
        )
        null_mask = {
            "votes": row["cuisine_id"] == 3,
            "avg_cost_for_two": row["location_id"] == 4,
        }
        null_mask["rating"] = row["location_id"] == 5
        facts.append(
            row | {name: None for name, is_null in null_mask.items() if is_null}
        )
    return {**dimensions, schema.FACT: facts}
