"""Synthetic test data builders. Each row builder returns defaults that a test can override."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dinescope.schema import CUISINE, FACT, LOCATION, RESTAURANT, RESTAURANT_TYPE, Table
from dinescope.warehouse.star import Star

HEADER = (
    "name,online_order,book_table,rate,votes,location,rest_type,cuisines,"
    "approx_cost(for two people)"
)
RECORD = "Fig Tree,Yes,No,4.1/5,10,Harbour,Cafe,Thai,800"


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_listing(**overrides) -> dict:
    defaults = {
        "listing_id": 1,
        "name": "Fig Tree",
        "address": "1 Mill Lane",
        "online_order": "Yes",
        "book_table": "No",
        "rate": "4.1/5",
        "votes": 10,
        "phone": "+000 1",
        "location": "Harbour",
        "rest_type": "Cafe",
        "cuisines": "Thai, Lao",
        "approx_cost": "800",
        "listed_under": "Doorstep",
    }
    return defaults | overrides


def update(update_id: int, hours: float | None, **overrides) -> dict:
    scraped_at = None if hours is None else make_timestamp(hours)
    timestamps = {
        "scraped_at": scraped_at,
        "received_at": make_timestamp((hours or 0) + 0.1),
    }
    return make_listing(update_id=update_id, **timestamps) | overrides


def make_delivery(
    file_id: int, content: str | None, file_name: str | None = None
) -> dict:
    name = file_name or f"file_{file_id}.csv"
    return {
        "file_id": file_id,
        "file_name": name,
        "delivered_at": make_timestamp(0),
        "content": content,
    }


def make_fact(rating: float | None = 4.0, **overrides) -> dict:
    defaults = {
        "restaurant_id": 1,
        "location_id": 1,
        "cuisine_id": 1,
        "rest_type_id": 1,
        "rating": None if rating is None else Decimal(f"{rating:.1f}"),
        "votes": 10,
        "avg_cost_for_two": 500,
        "online_order_flag": True,
        "book_table_flag": False,
    }
    return defaults | overrides


def to_arrow(table: Table, rows: list[dict | tuple]) -> pa.Table:
    columns = table.columns
    records = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=False)) for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: list[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def write_folder(folder: Path, tables: dict[Table, list], part: int = 0) -> str:
    """Write one Parquet part file per table under `folder`."""
    for table, rows in tables.items():
        table_dir = folder / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        temp_path = table_dir / "_unfinished"
        pq.write_table(to_arrow(table, rows), temp_path)
        temp_path.replace(table_dir / f"part-{part}.parquet")
    return str(folder)


def build_warehouse_tables(facts: list[dict]) -> dict[Table, list]:
    """Build fact rows with sequential IDs and dimension rows with keys 1 to 99.

    Odd location IDs map to North and even IDs to South.
    """
    ids = range(1, 100)
    return {
        FACT: [{"id": fact_id} | row for fact_id, row in enumerate(facts, start=1)],
        RESTAURANT: [(n, f"Place {n:02}") for n in ids],
        LOCATION: [(n, f"Area {n:02}", "North" if n % 2 else "South") for n in ids],
        CUISINE: [(n, f"Cuisine {n:02}") for n in ids],
        RESTAURANT_TYPE: [(n, f"Type {n:02}") for n in ids],
    }


def build_star(spark: SparkSession, facts: list[dict]) -> Star:
    tables = build_warehouse_tables(facts)
    return Star(lambda table: make_dataframe(spark, table, tables[table]))
