"""Write-audit-publish loads: stage a batch, validate the staged data, then publish it atomically or reject it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import ScratchSpace, new_scratch_path
from reelmart.functions.numbers import sum_money, null_to_zero
from reelmart.operators.joins import with_exists_flag
from reelmart.operators.rules import REJECT_RULE_COLUMN, Rule, apply_rules, passing
from reelmart.operators.summaries import union_with_label, combine_totals
from reelmart.quality.rules import AMOUNT_IS_POSITIVE, CUSTOMER_EXISTS
from reelmart.session import run_together
from reelmart.sources.landing import Sources, deduplicate_by_id
from reelmart.sources.tables import TableSet

LIVE_PAYMENTS_TABLE = "payments"
FINDINGS_TABLE = "findings"
PAYMENT_BATCH_RULES = (
    AMOUNT_IS_POSITIVE,
    CUSTOMER_EXISTS,
    Rule("unknown_rental", "rental_known"),
)


def write_audit_publish(
    tables: TableSet,
    table_name: str,
    batch_df: DataFrame,
    find_violations: Callable[[DataFrame], DataFrame],
) -> bool:
    """Overwrite ``table_name`` with ``batch_df`` if ``find_violations`` returns no rows for the staged data.

    Violations are written to the ``findings`` table; for a rejected batch, read them via ``TableSet.refused``.
    Use ``TableSet.roll_back`` to undo a published batch. Returns whether the batch was published.
    """
    tables.write(table_name, batch_df)
    tables.write(FINDINGS_TABLE, find_violations(tables[table_name]))
    if tables[FINDINGS_TABLE].isEmpty():
        tables.publish()
        return True
    tables.refuse(f"{table_name} failed validation")
    return False


@dataclass(frozen=True)
class PaymentBatchPublisher:
    """Validates payment batches against the distinct known rental and customer ids and publishes them to ``target``."""

    target: str
    rental_ids: DataFrame
    customer_ids: DataFrame

    def sound_rows(self, payments_df: DataFrame) -> DataFrame:
        """Return the deduplicated payments that pass every validation rule."""
        flagged_df = self._with_references(
            deduplicate_by_id("payment", payments_df), payments_df
        )
        return passing(flagged_df, PAYMENT_BATCH_RULES).select(*payments_df.columns)

    def faults(self, payments_df: DataFrame) -> DataFrame:
        """Return the payment ids that are duplicated or fail a rule, with their duplicate and invalid row counts."""
        row_counts_df = payments_df.groupBy(
            "payment_id", "customer_id", "rental_id", "amount"
        ).agg(F.count("*").alias("rows"))
        checked_df = apply_rules(
            self._with_references(row_counts_df, payments_df), PAYMENT_BATCH_RULES
        )
        violation_counts_df = checked_df.groupBy("payment_id").agg(
            (F.sum("rows") - 1).alias("repeated_rows"),
            F.sum(
                F.when(F.col(REJECT_RULE_COLUMN).isNull(), 0).otherwise(F.col("rows"))
            ).alias("bad_rows"),
            F.min(REJECT_RULE_COLUMN).alias(REJECT_RULE_COLUMN),
        )
        return violation_counts_df.filter("repeated_rows > 0 OR bad_rows > 0")

    def offer(self, batch_df: DataFrame) -> DataFrame:
        """Publish a batch if it is valid; return one row with its violation counts and the resulting live totals."""
        staging_tables = TableSet.open(batch_df.sparkSession, self.target)
        published = write_audit_publish(
            staging_tables, LIVE_PAYMENTS_TABLE, batch_df, self.faults
        )
        live_tables = TableSet.open(batch_df.sparkSession, self.target)
        live_df = (
            live_tables[LIVE_PAYMENTS_TABLE]
            if LIVE_PAYMENTS_TABLE in live_tables
            else batch_df.filter(F.lit(False))
        )
        return combine_totals(
            staging_tables[LIVE_PAYMENTS_TABLE].agg(F.count("*").alias("staged_rows")),
            staging_tables[FINDINGS_TABLE].agg(
                *(
                    null_to_zero(F.sum(column)).alias(column)
                    for column in ("repeated_rows", "bad_rows")
                ),
                F.lit(published).alias("published"),
            ),
            live_df.agg(
                F.count("*").alias("live_rows"),
                sum_money("amount").alias("live_amount"),
            ),
        )

    def _with_references(self, payments_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        for flag_column, ids_df in {
            "rental_known": self.rental_ids,
            "customer_known": self.customer_ids,
        }.items():
            payments_df = with_exists_flag(
                payments_df, ids_df, flag_column, spread_by="payment_id", profile=raw_df
            )
        return payments_df


def staged_load(
    spark: SparkSession, source: Sources | str, target: str | None = None
) -> DataFrame:
    """Publish the valid source payments, then the full raw batch if it passes validation.

    Readers get the valid payments either way. A rejected raw batch keeps a finding for every offending id.
    """
    sources = Sources.open(spark, source)
    with ScratchSpace(spark) as scratch:
        reference_id_dfs = run_together(
            spark,
            (
                partial(scratch.keep, sources.ids(table))
                for table in ("rental", "customer")
            ),
        )
        publisher = PaymentBatchPublisher(
            target or new_scratch_path(spark, "payments"), *reference_id_dfs
        )
        batch_dfs = {
            "screened": publisher.sound_rows(sources["payment"]),
            "raw": sources["payment"],
        }
        return union_with_label(
            "batch_name",
            {name: publisher.offer(batch_df) for name, batch_df in batch_dfs.items()},
        )
