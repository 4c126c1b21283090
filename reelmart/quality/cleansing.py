"""Source cleansing and review tables for loads with ``cleanse`` enabled.

Rental and payment rules are applied during fact validation instead, so that payments can still resolve their film
through a rejected rental, and every rejected fact is revalidated by the next load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import title_case
from reelmart.operators.joins import prune_to_batch_keys
from reelmart.operators.rules import REJECT_RULE_COLUMN, apply_rules
from reelmart.quality import rules
from reelmart.sources.landing import SOURCE_COLUMNS, Sources


def standardize_place_names(sources: Sources) -> Sources:
    """Return the sources with city and country names trimmed and title-cased."""
    standardized_name = F.when(
        F.col("kind").isin("city", "country"), title_case("lookup_name")
    ).otherwise(F.col("lookup_name"))
    return sources.replacing(
        lookup=sources["lookup"].withColumn("lookup_name", standardized_name)
    )


def clean_dimension_sources(sources: Sources) -> Sources:
    """Standardize place names and set malformed customer and staff emails to null."""
    cleaned_tables = {
        table: apply_rules(sources[table], rules.PERSON_RULES).select(
            *SOURCE_COLUMNS[table]
        )
        for table in ("customer", "staff")
    }
    return standardize_place_names(sources).replacing(**cleaned_tables)


def apply_film_rules(sources: Sources) -> DataFrame:
    """Return every film with flags for an invalid rental rate or a missing category."""
    validated = apply_rules(
        rules.prepare_films_for_validation(sources), rules.FILM_RULES
    )
    return validated.select(
        "film_id", "rental_rate", "rate_flagged", "category_name", "category_flagged"
    )


def build_review_tables(
    batch: Sources, rental_facts: DataFrame, rejected_payments: DataFrame
) -> dict[str, DataFrame]:
    """Build manual review tables of the rows repaired, flagged, rejected or deduplicated while loading ``batch``."""
    rentals = batch.current("rental").select("rental_id", "return_date")
    # A rental whose return date was set to null is stored as open.
    open_rentals = rental_facts.filter("return_date_actual IS NULL").select(
        "rental_id", "rental_date_actual"
    )
    batch_open_rentals = prune_to_batch_keys(open_rentals, batch["rental"], "rental_id")
    review_tables = {
        "cleared_returns": rentals.join(batch_open_rentals, "rental_id").filter(
            "return_date < rental_date_actual"
        ),
        "film_review": apply_film_rules(batch).filter(
            "rate_flagged OR category_flagged"
        ),
        "payment_alerts": rejected_payments.filter(
            F.col(REJECT_RULE_COLUMN) == rules.AMOUNT_IS_POSITIVE.rule_id
        ),
    }
    for table in rules.DUPLICATE_RULE_IDS:
        duplicate_counts = (
            batch[table]
            .groupBy(f"{table}_id")
            .agg((F.count("*") - 1).alias(rules.SKIPPED_ROWS))
        )
        review_tables[f"{table}_duplicates"] = duplicate_counts.filter(
            F.col(rules.SKIPPED_ROWS) > 0
        )
    return review_tables
