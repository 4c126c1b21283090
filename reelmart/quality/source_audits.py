"""Read-only audits that report potential load failures in landed sources without modifying or rejecting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import constraints
from reelmart.operators.joins import lookup_join
from reelmart.operators.rules import REJECT_RULE_COLUMN, Rule, apply_rules, score_rules
from reelmart.operators.summaries import union_with_label
from reelmart.plans import dimensions, facts, members
from reelmart.plans.calendar import Calendar
from reelmart.plans.keys import NaturalKeyMaps
from reelmart.plans.model import DIM_CUSTOMER, DIM_FILM, DIM_LOCATION, FACT_PAYMENT
from reelmart.sources.landing import SOURCE_COLUMNS, Sources, landed_name

# The parent tables that each source table references directly.
FOREIGN_KEY_REFERENCES = {
    "rental": ("customer", "staff", "inventory"),
    "payment": ("customer", "staff", "rental"),
    "inventory": ("film", "store"),
}


def build_landing_constraints(
    calendar: Calendar = Calendar(),
) -> list[constraints.Constraint]:
    """Map the warehouse constraints to the corresponding source columns."""
    rental = landed_name("rental")
    payment = landed_name("payment")
    film = landed_name("film")
    date_columns = (
        (rental, "rental_date"),
        (rental, "return_date"),
        (payment, "payment_date"),
    )
    width_checks = {
        "address": (
            DIM_LOCATION,
            ("address", "address2", "district", "postal_code", "phone"),
        ),
        "customer": (DIM_CUSTOMER, ("first_name", "last_name", "email")),
        "film": (DIM_FILM, ("title",)),
    }
    return [
        *(
            constraints.Unique(landed_name(table), [f"{table}_id"])
            for table in ("rental", "payment", "customer")
        ),
        constraints.not_null(rental, "rental_date"),
        constraints.not_null(payment, "amount"),
        *(
            constraints.within_days(table, column, *calendar.span)
            for table, column in date_columns
        ),
        *(
            constraints.max_width(
                landed_name(table), column, target.field(column).width
            )
            for table, (target, columns) in width_checks.items()
            for column in columns
        ),
        constraints.max_magnitude(
            payment, "amount", FACT_PAYMENT.field("payment_amount").limit
        ),
        constraints.max_magnitude(
            film, "rental_rate", DIM_FILM.field("rental_rate").limit
        ),
        constraints.max_magnitude(
            film, "replacement_cost", DIM_FILM.field("replacement_cost").limit
        ),
    ]


def constraint_audit(
    spark: SparkSession, source: Sources | str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count the landed rows that would violate each warehouse constraint, including duplicates and older versions."""
    sources = Sources.open(spark, source)
    table_by_landed_name = {landed_name(table): table for table in SOURCE_COLUMNS}
    return constraints.audit_constraints(
        lambda name: sources[table_by_landed_name[name]],
        build_landing_constraints(calendar),
    )


def strict_key_check(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Count unmatched rows for each required key lookup and report how a strict load must handle them.

    The ``outcome`` is ``ok`` if all rows match; otherwise it is ``drop`` for payments and ``abort`` for other tables.
    Rentals without a known inventory item and film never reach the lookups and are not checked.
    """
    sources = Sources.open(spark, source)
    key_maps = NaturalKeyMaps(sources)
    resolver = facts.FactKeyResolver.over_sources(sources)
    film_categories = members.primary_categories(sources).select(
        "film_id", F.col("category_id").alias("category_key")
    )
    films = key_maps.attach(sources["film"], "language", "film_id").join(
        film_categories, "film_id", "left"
    )
    customers = key_maps.attach(
        sources.current("customer"),
        "location",
        "customer_id",
        profile=sources["customer"],
    )
    rentals = resolver.rentals(sources.current("rental"), sources["rental"]).filter(
        "film_key IS NOT NULL"
    )
    rented_copies = resolver.rented_copies(sources["rental"])
    payments = resolver.payments(
        sources.current("payment"), sources["payment"], rented_copies
    )
    lookups = {
        "dim_film": (films, ("language", "category")),
        "bridge_film_actor": (
            dimensions.film_actors(sources, key_maps),
            ("film", "actor"),
        ),
        "dim_store": (
            key_maps.attach(sources["store"], "location", "store_id"),
            ("location",),
        ),
        "dim_staff": (
            key_maps.attach(sources["staff"], "store", "staff_id"),
            ("store",),
        ),
        "dim_customer": (customers, ("location",)),
        "fact_rental": (rentals, ("customer", "staff", "store")),
        "fact_payment": (payments, ("customer", "staff", "film", "store")),
    }
    scores = {
        table: score_rules(
            df, [Rule(name, f"{name}_key IS NOT NULL") for name in key_names]
        )
        for table, (df, key_names) in lookups.items()
    }
    missing_key_action = F.when(
        F.col("table_name") == "fact_payment", "drop"
    ).otherwise("abort")
    return (
        union_with_label("table_name", scores)
        .withColumnsRenamed({"rule_id": "key_name", "failed_rows": "missing_rows"})
        .withColumn(
            "outcome",
            F.when(F.col("missing_rows") == 0, "ok").otherwise(missing_key_action),
        )
    )


def orphan_references(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Return each orphaned foreign key value with the count and first id of the records that reference it."""
    sources = Sources.open(spark, source)
    reference_counts = {
        landed_name(table): constraints.count_referenced_values(
            sources.current(table),
            {
                f"{parent}_id": sources[parent].select(f"{parent}_id")
                for parent in parents
            },
            first_of=f"{table}_id",
        )
        for table, parents in FOREIGN_KEY_REFERENCES.items()
    }
    orphans = (
        union_with_label("table_name", reference_counts)
        .filter("value IS NOT NULL AND NOT known")
        .drop("known")
    )
    return orphans.withColumnsRenamed(
        {"value": "missing_id", "rows": "record_count", "first": "first_record_id"}
    )


def unmatched_payments(
    spark: SparkSession, source: Sources | str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the payments that have no matching rental fact, with the ``reason``."""
    sources = Sources.open(spark, source)
    resolved = facts.FactKeyResolver.over_sources(sources).rentals(
        sources.current("rental"), sources["rental"]
    )
    validated = apply_rules(resolved, facts.rental_rules(calendar))
    rentals = validated.select(
        "rental_id", F.col(REJECT_RULE_COLUMN).isNull().alias("loaded")
    )
    payments = lookup_join(
        sources.current("payment"),
        rentals,
        "rental_id",
        spread_by="payment_id",
        profile=sources["payment"],
    )
    reason = (
        F.when(F.col("rental_id").isNull(), "no_rental")
        .when(F.col("loaded").isNull(), "unknown_rental")
        .otherwise("rental_not_loaded")
    )
    return payments.filter("loaded IS NOT TRUE").select(
        "payment_id", "rental_id", "amount", reason.alias("reason")
    )
