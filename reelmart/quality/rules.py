"""The ten data quality rules, and helpers that prepare source rows for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmart.operators.dedup import get_latest_rows
from reelmart.operators.joins import lookup_join, with_exists_flag
from reelmart.operators.rules import Rule
from reelmart.plans import members
from reelmart.sources.landing import Sources

EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}\z"

RENTAL_DATE_NOT_NULL = Rule("DQ-01", "rental_date IS NOT NULL")
RETURN_NOT_BEFORE_RENTAL = Rule(
    "DQ-02",
    "(return_date < rental_date) IS NOT TRUE",
    flag="return_flagged",
    repairs={"return_date": "NULL"},
)
AMOUNT_IS_POSITIVE = Rule("DQ-03", "amount > 0")
CUSTOMER_EXISTS = Rule("DQ-04", "customer_known")
FILM_EXISTS = Rule("DQ-05", "film_known")
RATE_IS_POSITIVE = Rule("DQ-06", "rental_rate > 0", flag="rate_flagged")
# These two rules span multiple rows: deduplication keeps only the latest row per id.
DUPLICATE_RULE_IDS = {"payment": "DQ-07", "rental": "DQ-08"}
EMAIL_IS_WELL_FORMED = Rule(
    "DQ-09",
    f"email IS NULL OR email RLIKE r'{EMAIL_PATTERN}'",
    flag="email_cleared",
    repairs={"email": "NULL"},
)
FILM_HAS_CATEGORY = Rule(
    "DQ-10",
    "category_name IS NOT NULL",
    flag="category_flagged",
    repairs={"category_name": f"'{members.UNCATEGORIZED}'"},
)

RENTAL_RULES = (
    RENTAL_DATE_NOT_NULL,
    RETURN_NOT_BEFORE_RENTAL,
    CUSTOMER_EXISTS,
    FILM_EXISTS,
)
PAYMENT_RULES = (AMOUNT_IS_POSITIVE, CUSTOMER_EXISTS, FILM_EXISTS)
FILM_RULES = (RATE_IS_POSITIVE, FILM_HAS_CATEGORY)
PERSON_RULES = (EMAIL_IS_WELL_FORMED,)

SKIPPED_ROWS = "skipped_rows"


def prepare_rentals_for_validation(sources: Sources) -> DataFrame:
    """Return the latest row per rental, with ``skipped_rows``, ``film_known`` and ``customer_known``."""
    return _prepare_for_validation(
        sources,
        "rental",
        members.inventory_with_known_films(sources).select("inventory_id"),
    )


def prepare_payments_for_validation(sources: Sources) -> DataFrame:
    """Deduplicate and flag payments the same way as rentals, resolving the film through the rental's latest row."""
    inventory = members.inventory_with_known_films(sources)
    rentals = lookup_join(
        sources.current("rental"),
        inventory,
        "inventory_id",
        spread_by="rental_id",
        how="inner",
        profile=sources["rental"],
    )
    return _prepare_for_validation(sources, "payment", rentals.select("rental_id"))


def prepare_films_for_validation(sources: Sources) -> DataFrame:
    """Return each film with its primary category name, or null if it has none."""
    return sources["film"].join(members.primary_categories(sources), "film_id", "left")


def _prepare_for_validation(
    sources: Sources, table: str, keys_with_known_film: DataFrame
) -> DataFrame:
    raw_df, id_column = sources[table], f"{table}_id"
    df = get_latest_rows(
        raw_df, [id_column], "last_update", count_skipped_as=SKIPPED_ROWS
    )
    df = with_exists_flag(
        df, keys_with_known_film, "film_known", spread_by=id_column, profile=raw_df
    )
    return with_exists_flag(
        df,
        sources.ids("customer"),
        "customer_known",
        spread_by=id_column,
        profile=raw_df,
    )
