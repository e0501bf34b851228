"""Report tests on eight synthetic facts and three listings, with hand-calculated expected values."""

import pytest

from dinescope.catalog import JOBS
from dinescope.schema import RAW_LISTINGS, ZONES
from tests.building import make_fact, make_listing, build_warehouse_tables, write_folder
from tests.comparing import assert_same_rows

FACT_COLUMNS = (
    "restaurant_id",
    "location_id",
    "cuisine_id",
    "votes",
    "avg_cost_for_two",
)
# Rows are (rating, online_order_flag, *FACT_COLUMNS). Areas 1 and 3 are North; area 2 is South.
FACTS = [
    (4.0, True, 1, 1, 1, 100, 100),
    (4.5, True, 1, 1, 1, 50, 200),
    (3.0, False, 2, 1, 1, 20, 300),
    (None, False, 3, 1, 1, None, 400),
    (2.0, False, 1, 3, 2, 10, 5000),
    (3.6, True, 1, 2, 2, 30, 600),
    (None, True, 2, 2, 2, 0, None),
    (5.0, False, 3, None, 2, 90, 700),
]

LISTING_COLUMNS = (
    "listing_id",
    "name",
    "location",
    "rest_type",
    "cuisines",
    "rate",
    "votes",
    "approx_cost",
)
LISTINGS = [
    (1, "Place 01", "Area 01", "Type 02", "Cuisine 01, Lao, Lao", "4.0/5", 10, "800"),
    (1, "Place 01", "Area 01", "Type 02", "Cuisine 01, Lao, Lao", "4.0 /5", 10, "800"),
    (2, "place 01", "Area 01", "Cafe", "Lao,Cuisine 01 ,Thai", "3.25/5", 20, "1,001"),
    (3, "Fig Tree", "Harbour", "Cafe", "Thai, N/A", "NEW", 5, "800"),
]

# Rollup flags for zone and online, then zone, online and metrics. There is only one restaurant type.
FILTER_TOTALS = [
    (True, True, None, None, 8, 6, 3, 300, 3.68, 1043.0),
    (True, False, None, True, 4, 3, 2, 180, 4.03, 300.0),
    (True, False, None, False, 4, 3, 3, 120, 3.33, 1600.0),
    (False, True, "North", None, 5, 4, 3, 180, 3.38, 1200.0),
    (False, True, "South", None, 2, 1, 2, 30, 3.6, 600.0),
    (False, True, None, None, 1, 1, 1, 90, 5.0, 700.0),
    (False, False, "North", True, 2, 2, 1, 150, 4.25, 150.0),
    (False, False, "North", False, 3, 2, 3, 30, 2.5, 1900.0),
    (False, False, "South", True, 2, 1, 2, 30, 3.6, 600.0),
    (False, False, None, False, 1, 1, 1, 90, 5.0, 700.0),
]

FIRST_UNUSED = {
    "dim_restaurant": ("Place", 4),
    "dim_location": ("Area", 4),
    "dim_cuisine": ("Cuisine", 3),
    "dim_restaurant_type": ("Type", 2),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    facts = [
        make_fact(
            rating,
            online_order_flag=online,
            **dict(zip(FACT_COLUMNS, values, strict=True))
        )
        for rating, online, *values in FACTS
    ]
    listings = [
        make_listing(**dict(zip(LISTING_COLUMNS, values, strict=True)))
        for values in LISTINGS
    ]
    input_tables = {
        RAW_LISTINGS: listings,
        ZONES: [("Harbour", "South")],
        **build_warehouse_tables(facts),
    }
    return write_folder(tmp_path_factory.mktemp("worked"), input_tables)


def test_top_rated_neighbourhood_per_zone_requires_ten_ratings(spark, tmp_path):
    facts = [
        *[make_fact(4.0)] * 10,
        *[make_fact(3.0, location_id=3)] * 11,
        make_fact(5.0, location_id=5),
    ]
    leaders_df = JOBS["zone_leaders"](
        spark, write_folder(tmp_path, build_warehouse_tables(facts))
    )
    assert_same_rows(leaders_df, [("North", 22, 3.55, "Area 03", 11, "Area 01", 4.0)])
