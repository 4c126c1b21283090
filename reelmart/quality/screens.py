"""Pre-load screening: apply the data quality rules to landed sources."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.functions.numbers import null_to_zero
from reelmart.functions.text import null_to_blank
from reelmart.operators.rules import (
    REJECT_RULE_COLUMN,
    filter_accepted,
    apply_rules,
    filter_rejected,
    rule_score,
    score_rules,
)
from reelmart.operators.summaries import union_with_label, union_all
from reelmart.plans import members
from reelmart.quality import rules
from reelmart.quality.cleansing import apply_film_rules, standardize_place_names
from reelmart.quality.rules import SKIPPED_ROWS
from reelmart.session import run_together
from reelmart.sources.landing import SOURCE_COLUMNS, Sources
from reelmart.sources.tables import TableSet


def screen_rentals(
    spark: SparkSession, source: Sources | str, output: str | None = None
) -> DataFrame:
    """Validate rentals: deduplicate, reject undated and orphan rows, and set invalid return dates to null.

    Publishes ``screened_rental`` (see :func:`read_accepted_rows`), ``rental_errors`` and ``rental_duplicates``.
    Returns the validation result for every rental.
    """
    validated = apply_rules(
        rules.prepare_rentals_for_validation(Sources.open(spark, source)),
        rules.RENTAL_RULES,
    )
    screened = _publish_screening(TableSet.open(spark, output), "rental", validated, {})
    return screened.select(
        "rental_id",
        "rental_date",
        "return_date",
        "return_flagged",
        REJECT_RULE_COLUMN,
        SKIPPED_ROWS,
    )


def screen_payments(
    spark: SparkSession, source: Sources | str, output: str | None = None
) -> DataFrame:
    """Validate payments: deduplicate, and reject orphan rows and non-positive amounts.

    Publishes ``screened_payment`` (see :func:`read_accepted_rows`), ``payment_errors``, ``payment_duplicates``
    and, for invalid amounts, ``payment_alerts``. Returns the validation result for every payment.
    """
    validated = apply_rules(
        rules.prepare_payments_for_validation(Sources.open(spark, source)),
        rules.PAYMENT_RULES,
    )
    extra_logs = {
        "alerts": lambda df: df.filter(
            F.col(REJECT_RULE_COLUMN) == rules.AMOUNT_IS_POSITIVE.rule_id
        )
    }
    screened = _publish_screening(
        TableSet.open(spark, output), "payment", validated, extra_logs
    )
    return screened.select("payment_id", "amount", REJECT_RULE_COLUMN, SKIPPED_ROWS)


def read_accepted_rows(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the accepted rentals or payments of a published screening, repaired and in the source schema."""
    return filter_accepted(TableSet.open(spark, output)[f"screened_{table}"]).select(
        *SOURCE_COLUMNS[table]
    )


def flag_films(
    spark: SparkSession, source: Sources | str, output: str | None = None
) -> DataFrame:
    """Return every film with invalid-rate and missing-category flags; publish flagged films as ``film_review``."""
    films = materialize(apply_film_rules(Sources.open(spark, source)))
    tables = TableSet.open(spark, output)
    tables.write("film_review", films.filter("rate_flagged OR category_flagged"))
    tables.publish()
    return films


def clean_emails(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return every customer and staff member, with malformed emails flagged and set to null."""
    sources = Sources.open(spark, source)
    emails_by_table = {
        table: sources.current(table).select(
            F.col(f"{table}_id").alias("person_id"), "email"
        )
        for table in ("customer", "staff")
    }
    return apply_rules(
        union_with_label("person_type", emails_by_table), rules.PERSON_RULES
    )


def standardize_locations(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return resolved addresses with trimmed, title-cased place names and null ``address2`` as an empty string."""
    addresses = members.addresses(standardize_place_names(Sources.open(spark, source)))
    return addresses.select(
        "address_id", null_to_blank("address2").alias("address2"), "city", "country"
    )


def quality_rule_summary(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Count checked and failed rows for each of the ten rules, evaluating each rule independently."""
    sources = Sources.open(spark, source)
    skipped_count = null_to_zero(F.sum(SKIPPED_ROWS))
    duplicate_scores = {
        table: rule_score(rule_id, F.count("*") + skipped_count, skipped_count)
        for table, rule_id in rules.DUPLICATE_RULE_IDS.items()
    }
    scores = [
        score_rules(
            rules.prepare_rentals_for_validation(sources),
            rules.RENTAL_RULES,
            duplicate_scores["rental"],
        ),
        score_rules(
            rules.prepare_payments_for_validation(sources),
            rules.PAYMENT_RULES,
            duplicate_scores["payment"],
        ),
        score_rules(rules.prepare_films_for_validation(sources), rules.FILM_RULES),
        score_rules(sources.current("customer"), rules.PERSON_RULES),
    ]
    totals = (F.sum(column).alias(column) for column in ("checked_rows", "failed_rows"))
    return union_all(scores).groupBy("rule_id").agg(*totals).orderBy("rule_id")


def _publish_screening(
    tables: TableSet,
    table: str,
    validated: DataFrame,
    extra_logs: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Write the validation results once, derive the small logs from the written table, and publish them together."""
    tables.write(f"screened_{table}", validated.drop("film_known", "customer_known"))
    screened = tables[f"screened_{table}"]
    logs = {
        "errors": filter_rejected(screened),
        "duplicates": screened.filter(F.col(SKIPPED_ROWS) > 0).select(
            f"{table}_id", SKIPPED_ROWS
        ),
        **{name: build_log(screened) for name, build_log in extra_logs.items()},
    }
    run_together(
        tables.spark,
        (partial(tables.write, f"{table}_{name}", df) for name, df in logs.items()),
    )
    tables.publish()
    return screened
