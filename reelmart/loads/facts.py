"""Write fact tables by full overwrite or idempotent append."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import MONEY_TYPE, sum_money, null_to_zero
from reelmart.operators.joins import prune_to_batch_keys
from reelmart.operators.rules import REJECT_RULE_COLUMN, filter_rejected
from reelmart.operators.summaries import union_with_label, combine_totals
from reelmart.plans.calendar import Calendar
from reelmart.plans.model import Table
from reelmart.sources.landing import SOURCE_COLUMNS, deduplicate_by_id
from reelmart.sources.tables import TableLayout, TableSet

PAYMENT_LEDGER = "payment_ledger"
PAYMENT_LAYOUT = TableLayout(partition_by=["month_key"], cluster_by=["payment_id"])
RENTAL_LAYOUT = TableLayout(partition_by=["month_key"], cluster_by=["rental_id"])


def quarantine_table(source_table: str) -> str:
    """Return the name of the table that holds a source table's rejected rows."""
    return f"rejected_{source_table}"


def build_quarantine_rows(source_table: str, validated_rows: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reason, keeping the source schema so they can be reprocessed."""
    return filter_rejected(validated_rows).select(
        *SOURCE_COLUMNS[source_table], REJECT_RULE_COLUMN
    )


def write_facts(
    tables: TableSet,
    fact: Table,
    source_table: str,
    validated_rows: DataFrame,
    add_measures: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite a fact table and its quarantine table from ``validated_rows`` in a single pass.

    Of the columns from ``add_measures``, partitioning needs only the month. The rest are computed after the shuffle.
    """

    def finalize_rows(partitioned: DataFrame) -> DataFrame:
        with_measures = add_measures(
            partitioned.withColumnRenamed("month_key", "_folder")
        )
        return fact.conform(
            with_measures.withColumn("month_key", F.col("_folder")), "rejection"
        )

    rejection = F.when(
        F.col(REJECT_RULE_COLUMN).isNotNull(),
        F.struct(*SOURCE_COLUMNS[source_table], REJECT_RULE_COLUMN),
    )
    rows = add_measures(validated_rows).select(
        *validated_rows.columns, "month_key", rejection.alias("rejection")
    )
    rejected_rows = tables.write_except(
        fact.name, rows, fact.layout, "rejection", finalize_rows
    )
    tables.write(quarantine_table(source_table), rejected_rows.select("rejection.*"))
    tables.properties.pop(f"{fact.name}_rows", None)


def count_facts(tables: TableSet, name: str, inserted: int = 0) -> int:
    """Return the row count after ``inserted`` new rows, caching it in the table properties for later loads to add to."""
    cached_count = tables.properties.get(f"{name}_rows")
    row_count = (
        tables[name].count() if cached_count is None else int(cached_count) + inserted
    )
    tables.properties[f"{name}_rows"] = str(row_count)
    return row_count


def filter_new_payments(
    tables: TableSet,
    name: str,
    payments: DataFrame,
    calendar: Calendar,
    pending_payments: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate the source ``payments`` and drop those whose id is already in the table ``name``.

    A payment's date never changes, so only the batch's month partitions are scanned. ``pending_payments`` are
    known not to be in the table, so they are added to the batch without widening that scan.
    """
    deduplicated = deduplicate_by_id(
        "payment",
        (
            payments
            if pending_payments is None
            else payments.unionByName(pending_payments)
        ),
    )
    if name not in tables:
        return deduplicated
    months = [
        month
        for (month,) in payments.select(calendar.month_partition("payment_date"))
        .distinct()
        .collect()
    ]
    existing_ids = (
        tables[name].filter(F.col("month_key").isin(months)).select("payment_id")
    )
    return deduplicated.join(
        prune_to_batch_keys(existing_ids, payments, "payment_id"),
        "payment_id",
        "left_anti",
    )


def append_to_ledger(
    tables: TableSet, payments: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Append the source ``payments`` with new ids to ``payment_ledger``, without validation, and return them."""
    new_payments = filter_new_payments(
        tables, PAYMENT_LEDGER, payments, calendar
    ).withColumns(
        {
            "amount": null_to_zero("amount").cast(MONEY_TYPE),
            "month_key": calendar.month_partition("payment_date"),
        }
    )
    new_payments = tables.stage(new_payments)
    tables.append(PAYMENT_LEDGER, new_payments, PAYMENT_LAYOUT)
    return new_payments


def append_payment_batches(
    spark: SparkSession, batches: Iterable[DataFrame], target: str | None = None
) -> DataFrame:
    """Append and publish payment batches in order. Overlapping or replayed batches never double-count revenue.

    Returns the input, inserted and skipped row counts and the stored table's totals for each ``batch_number``.
    """
    tables = TableSet.open(spark, target)
    batch_summaries = {}
    for batch_number, batch in enumerate(batches, start=1):
        inserted_count = F.lit(append_to_ledger(tables, batch).count()).cast("bigint")
        tables.publish()
        totals = combine_totals(
            batch.agg(F.count("*").alias("offered_rows")),
            tables[PAYMENT_LEDGER].agg(
                F.count("*").alias("table_rows"),
                sum_money("amount").alias("table_amount"),
            ),
        )
        batch_summaries[batch_number] = totals.select(
            "offered_rows",
            inserted_count.alias("inserted_rows"),
            (F.col("offered_rows") - inserted_count).alias("skipped_rows"),
            "table_rows",
            "table_amount",
        )
    return union_with_label("batch_number", batch_summaries)
