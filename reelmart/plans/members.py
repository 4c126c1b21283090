"""Address, inventory and category records, built from the source tables before key assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import blank_to_null
from reelmart.operators.dedup import get_min_per_key
from reelmart.operators.joins import lookup_join
from reelmart.sources.landing import Sources

# Addresses that match on all of these columns are the same location.
ADDRESS_COLUMNS = (
    "address",
    "address2",
    "district",
    "city",
    "country",
    "postal_code",
    "phone",
)
OPTIONAL_ADDRESS_FIELDS = ("address2", "district", "postal_code", "phone")

UNCATEGORIZED = "Uncategorized"
# The default category is displayed with id -1. The key map uses the maximum bigint so its key is assigned last.
UNCATEGORIZED_DISPLAY_ID = -1
UNCATEGORIZED_KEY_MAP_ID = 2**63 - 1


def addresses(sources: Sources) -> DataFrame:
    """Return addresses with city and country names, dropping unmatched ones. Blank optional fields become null."""
    cities_df = lookup_join(
        sources.codes("city"),
        sources.codes("country"),
        "country_id",
        spread_by="city_id",
        how="inner",
    )
    city_names_df = cities_df.select(
        "city_id",
        F.col("city_name").alias("city"),
        F.col("country_name").alias("country"),
    )
    addresses_df = lookup_join(
        sources["address"],
        city_names_df,
        "city_id",
        spread_by="address_id",
        how="inner",
    )
    cleaned_df = addresses_df.withColumns(
        {field: blank_to_null(field) for field in OPTIONAL_ADDRESS_FIELDS}
    )
    return cleaned_df.select("address_id", *ADDRESS_COLUMNS)


def inventory_with_known_films(sources: Sources) -> DataFrame:
    """Return the inventory copies whose film exists, with the film's allowed rental duration."""
    durations_df = sources["film"].select(
        "film_id", F.col("rental_duration").alias("expected_duration_days")
    )
    copies_df = lookup_join(
        sources["inventory"],
        durations_df,
        "film_id",
        spread_by="inventory_id",
        how="inner",
    )
    return copies_df.select("inventory_id", "film_id", "expected_duration_days")


def categories(sources: Sources) -> DataFrame:
    """Return the film categories plus a default member for uncategorized films."""
    default_df = sources.spark.range(0, 1, numPartitions=1).select(
        F.lit(UNCATEGORIZED_KEY_MAP_ID).alias("category_id"),
        F.lit(UNCATEGORIZED).alias("category_name"),
    )
    return sources.codes("category").unionByName(default_df)


def known_film_categories(sources: Sources) -> DataFrame:
    """Return the film-category pairs whose category exists, with the category name. Duplicates are kept."""
    return lookup_join(
        sources["film_category"],
        sources.codes("category"),
        "category_id",
        spread_by="film_id",
        how="inner",
    )


def primary_categories(sources: Sources) -> DataFrame:
    """Return each film's first known category by name, breaking ties by the lowest id."""
    return get_min_per_key(
        known_film_categories(sources), ["film_id"], ["category_name", "category_id"]
    )
