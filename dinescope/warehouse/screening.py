"""Validation of cleaned listings against the warehouse constraints before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinescope.functions.text import null_if_missing
from dinescope.listings.cleaning import (
    clean_raw_listings,
    enrich_listings,
    parse_listings,
)
from dinescope.operators.projection import with_columns_no_pushdown
from dinescope.schema import CUISINE, INT, LOCATION, RATING, RESTAURANT, RESTAURANT_TYPE

# Maps each dimension attribute to its source column in the cleaned listings.
SOURCE_COLUMNS = {
    "name": "name",
    "neighbourhood": "location",
    "zone": "zone",
    "cuisine_name": "primary_cuisine",
    "type_name": "rest_type",
}

_LENGTH_RULES = {
    "name_too_long": RESTAURANT["name"],
    "location_too_long": LOCATION["neighbourhood"],
    "zone_too_long": LOCATION["zone"],
    "cuisine_too_long": CUISINE["cuisine_name"],
    "type_too_long": RESTAURANT_TYPE["type_name"],
}
_MAX_RATING = 99.9
_INT_RANGE = (-(2**31), 2**31 - 1)

# A listing that fails only this rule still contributes dimension members, but no fact row.
_MISSING_LOCATION_RULE = "location_missing"


def validate_listings(cleaned: DataFrame) -> DataFrame:
    """Convert missing strings to null, round the measures and list each row's `broken_rules`."""
    attributes = {
        source: null_if_missing(F.col(source)) for source in SOURCE_COLUMNS.values()
    }
    measures = {
        "rate": F.round("rate", 1),
        "approx_cost_for_two": F.round("approx_cost_for_two"),
    }
    normalized = with_columns_no_pushdown(cleaned, attributes | measures)
    violated_rules = (
        F.when(is_violated, rule)
        for rule, is_violated in _build_validation_rules().items()
    )
    return normalized.withColumn("broken_rules", F.concat_ws(",", *violated_rules))


def get_accepted_rows(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows that can be loaded, with the warehouse's column names and types."""
    return validated.filter(_is_accepted()).select(
        *extra_columns,
        *(F.col(source).alias(target) for target, source in SOURCE_COLUMNS.items()),
        # try_cast avoids an error if Spark pushes a later filter ahead of the range check.
        F.col("rate").try_cast(RATING).alias("rating"),
        "votes",
        F.col("approx_cost_for_two").try_cast(INT).alias("avg_cost_for_two"),
        F.col("online_order").alias("online_order_flag"),
        F.col("book_table").alias("book_table_flag"),
    )


def filter_with_location(accepted: DataFrame) -> DataFrame:
    """Keep the accepted rows that have a location. Only these become facts."""
    return accepted.filter(F.col("neighbourhood").isNotNull())


def build_incoming_facts(cleaned: DataFrame) -> DataFrame:
    """Return the facts a load would produce, with attributes instead of keys. Writes nothing."""
    return filter_with_location(get_accepted_rows(validate_listings(cleaned)))


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that are excluded from the load entirely."""
    return validated.filter(~_is_accepted())


def violations(validated: DataFrame) -> DataFrame:
    """Return the rows that produce no fact, exploded to one row per violated `rule`."""
    invalid = validated.filter(F.col("broken_rules") != "")
    return invalid.withColumn("rule", F.explode(F.split("broken_rules", ","))).drop(
        "broken_rules"
    )


def find_scrape_violations(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the `violations` in a scrape's cleaned listings.

    Duplicate rows violate the same rules, so only the few invalid rows need to be deduplicated.
    """
    validated = validate_listings(
        enrich_listings(parse_listings(raw.withColumn("_raw", F.struct("*"))), zones)
    )
    invalid = validated.filter(F.col("broken_rules") != "").select("_raw.*")
    return violations(validate_listings(clean_raw_listings(invalid, zones)))


def _is_accepted() -> Column:
    return F.col("broken_rules").isin("", _MISSING_LOCATION_RULE)


def _build_validation_rules() -> dict[str, Column]:
    rules = {
        f"{name}_missing": F.col(name).isNull() for name in ("name", "location", "zone")
    }
    for rule, field in _LENGTH_RULES.items():
        rules[rule] = F.length(SOURCE_COLUMNS[field.name]) > field.max_length
    rules["rating_out_of_range"] = F.abs("rate") > _MAX_RATING
    rules["cost_out_of_range"] = ~F.col("approx_cost_for_two").between(*_INT_RANGE)
    return rules
