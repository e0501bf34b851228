"""Schemas and warehouse constraints for the tables that the library reads and writes."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
RATING = DecimalType(3, 1)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `points_to` is the dimension that a foreign key references."""

    name: str
    type: DataType = TEXT
    required: bool = False
    max_length: int | None = None
    primary_key: bool = False
    points_to: str | None = None

    @property
    def rules(self) -> dict:
        """The constraints as a column metadata dictionary."""
        names = ("required", "max_length", "primary_key", "points_to")
        return {name: getattr(self, name) for name in names if getattr(self, name)}


@dataclass(frozen=True)
class Table:
    """A table name and its column definitions."""

    name: str
    fields: tuple[Field, ...]

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        """The name of the primary key."""
        return next(field.name for field in self.fields if field.primary_key)

    @property
    def schema(self) -> StructType:
        """The Spark schema, with constraints stored as column metadata."""
        return StructType(
            [StructField(f.name, f.type, True, f.rules) for f in self.fields]
        )


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table with a surrogate key. `label` is the column that names each member."""

    label: str

    @property
    def texts(self) -> list[str]:
        """The required attribute columns: the label and, for a location, the zone."""
        return [
            field.name
            for field in self.fields
            if field.required and not field.primary_key
        ]


def _key(name: str) -> Field:
    return Field(name, BIGINT, required=True, primary_key=True)


RAW_LISTINGS = Table(
    "raw_listings",
    (
        Field("listing_id", BIGINT),
        Field("name"),
        Field("address"),
        Field("online_order"),
        Field("book_table"),
        Field("rate"),
        Field("votes", INT),
        Field("phone"),
        Field("location"),
        Field("rest_type"),
        Field("dish_liked"),
        Field("cuisines"),
        Field("approx_cost"),
        Field("reviews_list"),
        Field("menu_item"),
        Field("listed_under"),
    ),
)

CLEANED_LISTINGS = Table(
    "cleaned_listings",
    (
        Field("listing_id", BIGINT),
        Field("name"),
        Field("address"),
        Field("online_order", BOOLEAN),
        Field("book_table", BOOLEAN),
        Field("rate", DOUBLE),
        Field("votes", INT),
        Field("location"),
        Field("rest_type"),
        Field("cuisines"),
        Field("approx_cost_for_two", DOUBLE),
        Field("listed_under"),
        Field("zone"),
        Field("primary_cuisine"),
    ),
)

DELIVERIES = Table(
    "listing_files",
    (
        Field("file_id", BIGINT),
        Field("file_name"),
        Field("delivered_at", TIMESTAMP),
        Field("content"),
    ),
)

UPDATES = Table(
    "listing_updates",
    (
        Field("update_id", BIGINT),
        Field("listing_id", BIGINT),
        Field("scraped_at", TIMESTAMP),
        Field("received_at", TIMESTAMP),
        Field("removed", BOOLEAN),
        Field("name"),
        Field("online_order"),
        Field("book_table"),
        Field("rate"),
        Field("votes", INT),
        Field("location"),
        Field("rest_type"),
        Field("cuisines"),
        Field("approx_cost"),
    ),
)

ZONES = Table("zone_lookup", (Field("location"), Field("zone")))

# Raw columns required to clean and load a scrape.
REQUIRED_RAW_COLUMNS = (
    "name",
    "online_order",
    "book_table",
    "rate",
    "votes",
    "location",
    "rest_type",
    "cuisines",
    "approx_cost",
)

# Maps raw column names to CSV headers where the two differ.
CSV_HEADERS = {"approx_cost": "approx_cost(for two people)"}

RESTAURANT = Dimension(
    "dim_restaurant",
    (_key("restaurant_id"), Field("name", required=True, max_length=255)),
    label="name",
)

LOCATION = Dimension(
    "dim_location",
    (
        _key("location_id"),
        Field("neighbourhood", required=True, max_length=100),
        Field("zone", required=True, max_length=50),
    ),
    label="neighbourhood",
)

CUISINE = Dimension(
    "dim_cuisine",
    (
        _key("cuisine_id"),
        Field("cuisine_name", required=True, max_length=100),
        Field("cuisine_category", max_length=50),
    ),
    label="cuisine_name",
)

RESTAURANT_TYPE = Dimension(
    "dim_restaurant_type",
    (_key("rest_type_id"), Field("type_name", required=True, max_length=100)),
    label="type_name",
)

DIMENSIONS = (RESTAURANT, LOCATION, CUISINE, RESTAURANT_TYPE)

MEASURES = (
    Field("rating", RATING),
    Field("votes", INT),
    Field("avg_cost_for_two", INT),
    Field("online_order_flag", BOOLEAN),
    Field("book_table_flag", BOOLEAN),
)

FACT = Table(
    "fact_restaurant_performance",
    (
        _key("id"),
        *(Field(d.key, BIGINT, points_to=d.name) for d in DIMENSIONS),
        *MEASURES,
    ),
)

# Fact table filter columns: indexed in a database and used as sort keys in files.
FILTER_COLUMNS = ("location_id", "cuisine_id", "rest_type_id", "rating", "votes")

STAR_TABLES = (*DIMENSIONS, FACT)

DASHBOARD_LISTINGS = Table(
    "dashboard_listings",
    (
        Field("id", BIGINT),
        *(Field(column) for dimension in DIMENSIONS for column in dimension.texts),
        Field("rating", DOUBLE),
        *MEASURES[1:],
    ),
)
