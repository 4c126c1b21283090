"""Lazy query plans that build the dimension and bridge tables from the sources and key maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import day_of
from reelmart.functions.text import full_name
from reelmart.operators.history import Scd2Spec
from reelmart.operators.joins import lookup_join
from reelmart.operators.rules import Rule
from reelmart.plans import members
from reelmart.plans.keys import KeyMaps
from reelmart.sources.landing import Sources

CUSTOMER_HISTORY = Scd2Spec(
    "customer_id",
    tracked=("email", "address_id", "active"),
    overwritten=("first_name", "last_name"),
)
CAST_RULES = (
    Rule("unknown_film", "film_key IS NOT NULL"),
    Rule("unknown_actor", "actor_key IS NOT NULL"),
)


def languages(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Build the language dimension with trimmed names."""
    return keys.attach(sources.codes("language"), "language").withColumn(
        "language_name", F.trim("language_name")
    )


def categories(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Build the category dimension, including the default member."""
    category_id = F.col("category_id")
    display_id = F.when(
        category_id == members.UNCATEGORIZED_KEY_MAP_ID,
        members.UNCATEGORIZED_DISPLAY_ID,
    )
    return keys.attach(members.categories(sources), "category").withColumn(
        "category_id", display_id.otherwise(category_id)
    )


def actors(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Build the actor dimension with full names."""
    return keys.attach(sources["actor"], "actor").withColumn("full_name", full_name())


def films_without_category(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Return films with their film, language and optional original language keys, but no category columns."""
    films_df = keys.attach(sources["film"], "language", "film_id")
    films_df = keys.attach(films_df, "language", "film_id", role="original_language")
    return keys.attach(films_df, "film").withColumnRenamed("length", "length_minutes")


def films(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Build the film dimension with languages and exactly one category per film, so fact joins never fan out."""
    films_df = films_without_category(sources, keys).join(
        members.primary_categories(sources), "film_id", "left"
    )
    films_df = films_df.withColumns(
        {
            "category_id": F.coalesce(
                "category_id", F.lit(members.UNCATEGORIZED_KEY_MAP_ID)
            ),
            "category_name": F.coalesce("category_name", F.lit(members.UNCATEGORIZED)),
        }
    )
    return keys.attach(films_df, "category", "film_id")


def stores(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Build the store dimension with each store's location key and manager name, if any."""
    managers_df = sources["staff"].select(
        F.col("staff_id").alias("manager_staff_id"), full_name().alias("manager_name")
    )
    stores_df = lookup_join(
        sources["store"], managers_df, "manager_staff_id", spread_by="store_id"
    )
    return keys.attach(keys.attach(stores_df, "store"), "location", "store_id")


def staff(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Build the staff dimension with home store keys, including inactive staff."""
    staff_df = keys.attach(keys.attach(sources["staff"], "store", "staff_id"), "staff")
    return staff_df.withColumn("full_name", full_name())


def customers(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Build one current SCD2 version per customer from their latest record, effective from their signup date."""
    customers_df = keys.attach(sources.current("customer"), "customer")
    return keys.attach(
        customers_df, "location", "customer_id", profile=sources["customer"]
    ).withColumns(
        {
            "full_name": full_name(),
            "eff_start_date": day_of("create_date"),
            "eff_end_date": F.lit(None),
            "is_current": F.lit(True),
        }
    )


def film_copies(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Return every inventory copy with its film key, store key and allowed rental duration; null where unknown."""
    inventory_df = sources["inventory"]
    durations_df = sources["film"].select(
        "film_id", F.col("rental_duration").alias("expected_duration_days")
    )
    copies_df = lookup_join(
        inventory_df,
        keys.attach(durations_df, "film"),
        "film_id",
        spread_by="inventory_id",
    )
    return lookup_join(
        copies_df,
        keys.key_map("store"),
        "store_id",
        spread_by="inventory_id",
        profile=inventory_df,
    )


def film_actors(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Return distinct film-actor pairs, with a null key for an unknown film or actor; see ``CAST_RULES``."""
    pairs_df = sources["film_actor"]
    bridge_df = lookup_join(
        pairs_df.distinct(),
        keys.key_map("film"),
        "film_id",
        spread_by="actor_id",
        profile=pairs_df,
    )
    return lookup_join(
        bridge_df,
        keys.key_map("actor"),
        "actor_id",
        spread_by="film_id",
        profile=pairs_df,
    )


def film_categories(sources: Sources, keys: KeyMaps) -> DataFrame:
    """Return distinct film-category pairs where both exist, flagging each film's primary category."""
    primary_df = members.primary_categories(sources).select(
        "film_id", F.col("category_id").alias("primary_id")
    )
    pairs_df = (
        members.known_film_categories(sources)
        .select("film_id", "category_id")
        .distinct()
    )
    bridge_df = lookup_join(
        keys.attach(pairs_df, "category", "film_id"),
        primary_df.join(keys.key_map("film"), "film_id"),
        "film_id",
        spread_by="category_id",
        how="inner",
        profile=sources["film_category"],
    )
    return bridge_df.withColumn(
        "is_primary", F.col("category_id") == F.col("primary_id")
    )


# Builders for the tables that depend only on the sources and key maps.
DIMENSION_BUILDERS = {
    "dim_language": languages,
    "dim_category": categories,
    "dim_actor": actors,
    "dim_film": films,
    "dim_store": stores,
    "dim_staff": staff,
    "dim_customer": customers,
    "film_copy": film_copies,
    "bridge_film_category": film_categories,
}
