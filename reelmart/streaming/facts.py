"""Streaming jobs for rental facts, payment facts and daily revenue. Outputs use source ids, not surrogate keys.

Each micro-batch looks up only its own ids in the other source tables. Rows quarantined by earlier runs are revalidated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import day_of
from reelmart.functions.numbers import sum_money
from reelmart.loads.facts import (
    PAYMENT_LAYOUT,
    RENTAL_LAYOUT,
    quarantine_table,
    build_quarantine_rows,
    filter_new_payments,
)
from reelmart.operators.changes import drop_stale_rows
from reelmart.operators.joins import matching
from reelmart.operators.rules import filter_accepted, apply_rules
from reelmart.operators.summaries import union_all
from reelmart.plans import facts
from reelmart.plans.settings import Settings
from reelmart.session import run_together
from reelmart.sources.landing import Sources, deduplicate_by_id
from reelmart.sources.tables import FILE_COLUMN, TableLayout, TableSet
from reelmart.streaming.runner import merge_stream, read_source_stream

RENTAL_FACTS = "rental_facts"
PAYMENT_FACTS = "payment_facts"
DAILY_REVENUE = "daily_revenue"
REJECTED_RENTALS = quarantine_table("rental")
REJECTED_PAYMENTS = quarantine_table("payment")

RENTAL_COLUMNS = (
    "rental_id",
    "customer_id",
    "staff_id",
    "film_id",
    "store_id",
    "rental_date_key",
    "return_date_key",
    "rental_duration_days",
    "is_late_return",
    "days_overdue",
)
PAYMENT_COLUMNS = (
    "payment_id",
    "customer_id",
    "staff_id",
    "rental_id",
    "film_id",
    "store_id",
    "payment_date_key",
    "payment_amount",
)
_INVENTORY_KEY_TO_ID = {"film_key": "film_id", "store_key": "store_id"}


def stream_rental_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert incoming rentals into the rental fact table, regardless of arrival order.

    An older row never replaces a newer one. A rental whose latest row fails validation is quarantined in
    ``rejected_rental`` instead.
    """
    rental_stream = read_source_stream(spark, source, "rental", files_per_batch)
    merger = _FactMerger(Sources.open(spark, source), settings)
    return merge_stream(
        rental_stream, merger.merge_rentals, target, RENTAL_FACTS, REJECTED_RENTALS
    ).select(*RENTAL_COLUMNS)


def stream_payment_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append incoming payments to the fact table exactly once, quarantining invalid ones in ``rejected_payment``."""
    payment_stream = read_source_stream(spark, source, "payment", files_per_batch)
    merger = _FactMerger(Sources.open(spark, source), settings)
    return merge_stream(
        payment_stream, merger.append_payments, target, PAYMENT_FACTS, REJECTED_PAYMENTS
    ).select(*PAYMENT_COLUMNS)


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Maintain daily revenue per store. Late-arriving payments count toward their payment date; duplicates are ignored.

    This job also maintains the payment fact table, so it needs a dedicated ``target``.
    """
    payment_stream = read_source_stream(spark, source, "payment", files_per_batch)
    merger = _FactMerger(Sources.open(spark, source), settings)
    return merge_stream(
        payment_stream,
        merger.add_to_daily_revenue,
        target,
        DAILY_REVENUE,
        REJECTED_PAYMENTS,
    )


@dataclass(frozen=True)
class _FactMerger:
    sources: Sources
    settings: Settings

    @cached_property
    def resolver(self) -> facts.FactKeyResolver:
        return facts.FactKeyResolver.over_sources(self.sources)

    def merge_rentals(
        self, tables: TableSet, batch: DataFrame, waiting: bool = False
    ) -> None:
        """Upsert each rental's latest version into the fact or quarantine table and delete it from the other."""
        changes_df, loaded_df = deduplicate_by_id("rental", batch), batch.select(
            "rental_id"
        ).limit(0)
        if RENTAL_FACTS in tables and not waiting:
            timestamps_df = tables.located(RENTAL_FACTS).select(
                "rental_id", "last_update", FILE_COLUMN
            )
            loaded_df = tables.stage(matching(timestamps_df, batch, ["rental_id"]))
            existing_dfs = (
                df.select("rental_id", "last_update")
                for df in (loaded_df, tables[REJECTED_RENTALS])
            )
            changes_df = drop_stale_rows(
                changes_df, union_all(existing_dfs), "rental_id", "last_update"
            )
        resolved_df = self.resolver.rentals(changes_df, batch)
        validated_df = tables.stage(
            apply_rules(resolved_df, facts.rental_rules(self.settings.calendar))
        )
        measures_df = facts.with_rental_measures(
            filter_accepted(validated_df), self.settings
        ).withColumnsRenamed(_INVENTORY_KEY_TO_ID)
        facts_df = measures_df.select(*RENTAL_COLUMNS, "last_update", "month_key")
        ids_df = validated_df.select("rental_id")
        replaced_keys_df = loaded_df.drop("last_update").join(
            ids_df, "rental_id", "left_semi"
        )
        run_together(
            tables.spark,
            [
                partial(
                    tables.replace_matching,
                    RENTAL_FACTS,
                    replaced_keys_df,
                    facts_df,
                    RENTAL_LAYOUT,
                ),
                partial(
                    tables.replace_matching,
                    REJECTED_RENTALS,
                    ids_df,
                    build_quarantine_rows("rental", validated_df),
                ),
            ],
        )

    def append_payments(
        self, tables: TableSet, batch: DataFrame, waiting: bool = False
    ) -> DataFrame:
        """Write payments that are not yet loaded to the fact or quarantine table and return the new facts."""
        new_payments_df = (
            batch
            if waiting
            else filter_new_payments(
                tables, PAYMENT_FACTS, batch, self.settings.calendar
            )
        )
        rental_inventory_df = self.resolver.rented_copies(
            tables.stage(facts.get_rentals_for_payments(self.sources, batch))
        )
        resolved_df = self.resolver.payments(
            new_payments_df, batch, rental_inventory_df
        )
        validated_df = tables.stage(
            apply_rules(resolved_df, facts.payment_rules(self.settings))
        )
        measures_df = facts.with_payment_measures(
            filter_accepted(validated_df), self.settings
        ).withColumnsRenamed(_INVENTORY_KEY_TO_ID)
        facts_df = measures_df.select(*PAYMENT_COLUMNS, "month_key")
        ids_df = validated_df.select("payment_id")
        run_together(
            tables.spark,
            [
                partial(tables.append, PAYMENT_FACTS, facts_df, PAYMENT_LAYOUT),
                partial(
                    tables.replace_matching,
                    REJECTED_PAYMENTS,
                    ids_df,
                    build_quarantine_rows("payment", validated_df),
                ),
            ],
        )
        return measures_df

    def add_to_daily_revenue(
        self, tables: TableSet, batch: DataFrame, waiting: bool = False
    ) -> None:
        """Add new payments to daily store totals, deduplicating against the fact table published in the same commit."""
        group_keys = ["store_id", "payment_day"]
        revenue_df = self.append_payments(tables, batch, waiting).select(
            "store_id",
            day_of("payment_date").alias("payment_day"),
            F.col("payment_amount").alias("total_revenue"),
            "payment_count",
        )
        if DAILY_REVENUE in tables:
            revenue_df = revenue_df.unionByName(
                matching(tables[DAILY_REVENUE], revenue_df, group_keys)
            )
        totals_df = revenue_df.groupBy(group_keys).agg(
            sum_money("total_revenue").alias("total_revenue"),
            F.sum("payment_count").alias("payment_count"),
        )
        tables.upsert(
            DAILY_REVENUE,
            tables.stage(totals_df),
            group_keys,
            TableLayout(cluster_by=["payment_day", "store_id"]),
        )
