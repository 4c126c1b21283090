"""Read-only audits of stored warehouse tables.

A ``location`` argument is either a published warehouse or a landing directory, which is first loaded into a
trial warehouse under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import sum_money
from reelmart.loads.facts import quarantine_table
from reelmart.loads.refresh import FACT_TABLES, get_loaded_tables
from reelmart.operators.constraints import (
    audit_constraints,
    count_referenced_values,
    count_orphan_rows,
)
from reelmart.operators.rules import REJECT_RULE_COLUMN
from reelmart.operators.summaries import union_with_label, count_table_rows
from reelmart.plans.model import DATE_KEY_COLUMNS, STAR_TABLE_NAMES, STAR_TABLES
from reelmart.plans.star import StarSchema, StoredStar
from reelmart.quality.reconcile import reconcile
from reelmart.sources.landing import Sources

# Maps each output column of the foreign key audit to the dimension it checks.
FOREIGN_KEY_AUDITS = {
    "missing_customers": "customer",
    "missing_films": "film",
    "missing_stores": "store",
    "missing_staff": "staff",
    "missing_dates": "date",
}


def audit_star(star: StarSchema) -> DataFrame:
    """Return row counts for the twelve tables and, for each fact table, orphan row counts per dimension.

    Orphan counts are null for non-fact tables and for empty fact tables. Return dates are not checked.
    """
    parent_keys = {
        f"{dimension}_key": star[f"dim_{dimension}"].select(f"{dimension}_key")
        for dimension in FOREIGN_KEY_AUDITS.values()
    }
    count_exprs = [
        count_orphan_rows(f"{dimension}_key").alias(name)
        for name, dimension in FOREIGN_KEY_AUDITS.items()
    ]
    orphan_counts = {
        fact: count_referenced_values(
            star[fact].withColumnRenamed(DATE_KEY_COLUMNS[fact], "date_key"),
            parent_keys,
        ).agg(*count_exprs)
        for fact in FACT_TABLES
    }
    row_counts = count_table_rows({name: star[name] for name in STAR_TABLE_NAMES})
    return row_counts.join(
        union_with_label("table_name", orphan_counts), "table_name", "left"
    )


def validate_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Run the post-load audit: count the rows of the twelve tables and the fact keys that match no dimension row.

    A trial load keeps every fact so that unmatched keys are reported. See :func:`audit_star` for the columns.
    """
    return audit_star(
        StoredStar(
            get_loaded_tables(spark, location, STAR_TABLE_NAMES, keep_unloadable=True)
        )
    )


def warehouse_constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count primary key, foreign key, not-null and size constraint violations in the twelve tables."""
    tables = get_loaded_tables(spark, location, STAR_TABLE_NAMES)
    return audit_constraints(
        tables.__getitem__,
        [constraint for table in STAR_TABLES for constraint in table.constraints()],
    )


def quarantine_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count quarantined rows by fact table and rejection reason, and sum the rejected payment amounts.

    These add up to the differences reported by :func:`reconciliation`.
    """
    tables = get_loaded_tables(spark, location, FACT_TABLES)
    rentals, payments = (
        tables[quarantine_table(table)].groupBy(REJECT_RULE_COLUMN)
        for table in ("rental", "payment")
    )
    rejected_count = F.count("*").alias("rejected_rows")
    summaries = {
        "fact_rental": rentals.agg(rejected_count),
        "fact_payment": payments.agg(
            rejected_count, sum_money("amount").alias("rejected_amount")
        ),
    }
    return union_with_label("table_name", summaries)


def reconciliation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compare source row counts and revenue with the fact tables of ``warehouse``, or of a trial load."""
    tables = get_loaded_tables(spark, warehouse or source, FACT_TABLES)
    return reconcile(Sources.open(spark, source), tables.__getitem__)
