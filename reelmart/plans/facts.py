"""Transformations for the rental and payment fact tables: key lookups, validation rules and measures."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import date_key, day_of, days_overdue
from reelmart.functions.numbers import null_to_zero
from reelmart.operators.history import join_as_of, backdate_first_versions
from reelmart.operators.joins import lookup_join, prune_to_batch_keys, prune_with_bitmap
from reelmart.operators.rules import Rule
from reelmart.plans.calendar import Calendar
from reelmart.plans.dimensions import film_copies
from reelmart.plans.keys import KeyMaps, SurrogateKeyMaps, UncheckedKeyMaps
from reelmart.plans.model import DIM_CUSTOMER, FACT_PAYMENT, FACT_RENTAL, FILM_COPY
from reelmart.plans.settings import DAY_COUNT_RULES, Settings
from reelmart.quality.rules import AMOUNT_IS_POSITIVE
from reelmart.sources.landing import Sources, deduplicate_by_id
from reelmart.sources.tables import TableSet

# The only source rental columns needed to resolve a payment.
RENTED_COPY_COLUMNS = ("rental_id", "inventory_id", "last_update")

_CUSTOMER_STAFF_RULES = (
    Rule("unknown_customer", "customer_key IS NOT NULL"),
    Rule("unknown_staff", "staff_key IS NOT NULL"),
)
_INVENTORY_RULES = (
    Rule("unknown_copy", "copy_known"),
    Rule("unknown_film", "film_key IS NOT NULL"),
    Rule("unknown_store", "store_key IS NOT NULL"),
)


def rental_rules(calendar: Calendar) -> list[Rule]:
    """Return the rules a resolved rental must pass to be loaded."""
    return [
        Rule("undated", "rental_date IS NOT NULL"),
        Rule("outside_calendar", calendar.covers("rental_date")),
        *_CUSTOMER_STAFF_RULES,
        *_INVENTORY_RULES,
    ]


def payment_rules(settings: Settings) -> list[Rule]:
    """Return the rules a resolved payment must pass to be loaded. Its rental must exist, but need not be loaded."""
    return [
        *([AMOUNT_IS_POSITIVE] if settings.cleanse else []),
        Rule("outside_calendar", settings.calendar.covers("payment_date")),
        *_CUSTOMER_STAFF_RULES,
        Rule("no_rental", "rental_id IS NOT NULL"),
        Rule("unknown_rental", "rental_known"),
        *_INVENTORY_RULES,
    ]


@dataclass(frozen=True)
class FactKeyResolver:
    """Adds dimension keys to rentals and payments. No row is dropped or duplicated; unmatched rows get a null key.

    ``raw_df`` is the landing table that the input rows came from. It contains all of their keys and is
    cheap to sample for hot keys, such as the walk-in customer account.
    """

    copies: DataFrame
    customers: DataFrame
    staff: DataFrame
    history: _CustomerVersions | None = None

    @classmethod
    def over_sources(cls, sources: Sources) -> FactKeyResolver:
        """Create a resolver backed by the source tables, using natural keys."""
        key_maps = UncheckedKeyMaps(sources)
        return cls._with(FILM_COPY.conform(film_copies(sources, key_maps)), key_maps)

    @classmethod
    def over_tables(cls, tables: TableSet, settings: Settings) -> FactKeyResolver:
        """Create a resolver backed by the warehouse's stored surrogate keys."""
        resolver = cls._with(tables[FILM_COPY.name], SurrogateKeyMaps(tables))
        if settings.historic_customers and DIM_CUSTOMER.name in tables:
            return replace(
                resolver,
                history=_CustomerVersions(tables[DIM_CUSTOMER.name], settings.calendar),
            )
        return resolver

    @classmethod
    def _with(cls, copies_df: DataFrame, key_maps: KeyMaps) -> FactKeyResolver:
        return cls(
            copies_df.withColumn("copy_known", F.lit(True)),
            key_maps.key_map("customer"),
            key_maps.key_map("staff"),
        )

    def rentals(self, rentals: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Add the film, store, staff and customer keys to rentals."""
        return self.with_people("rental", self.with_copies(rentals, raw_df), raw_df)

    def rented_copies(self, raw_df: DataFrame) -> DataFrame:
        """Return the film and store keys for the latest record of each raw rental."""
        return self.with_copies(
            deduplicate_by_id("rental", raw_df.select(*RENTED_COPY_COLUMNS)), raw_df
        )

    def payments(
        self, payments: DataFrame, raw_df: DataFrame, rented_copies_df: DataFrame
    ) -> DataFrame:
        """Add each payment's own customer and staff keys, and its rental's film and store keys from ``rented_copies_df``."""
        rented_copies_df = rented_copies_df.select(
            "rental_id",
            F.lit(True).alias("rental_known"),
            "copy_known",
            "film_key",
            "store_key",
        )
        return self.with_people(
            "payment",
            _join_fact_lookup(
                "payment", payments, raw_df, rented_copies_df, "rental_id"
            ),
            raw_df,
        )

    def with_copies(self, rentals: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Add the film and store keys of each rental's inventory copy."""
        return _join_fact_lookup("rental", rentals, raw_df, self.copies, "inventory_id")

    def with_people(
        self, fact_name: str, df: DataFrame, raw_df: DataFrame
    ) -> DataFrame:
        """Add the staff and customer keys to rentals or payments."""
        # Join staff last: it is more likely to be broadcast, so its key is not carried through a join shuffle.
        return _join_fact_lookup(
            fact_name,
            self.with_customers(fact_name, df, f"{fact_name}_date", raw_df),
            raw_df,
            self.staff,
            "staff_id",
        )

    def with_customers(
        self, fact_name: str, df: DataFrame, timestamp_col: str, raw_df: DataFrame
    ) -> DataFrame:
        """Add the customer key: the version as of ``timestamp_col`` if history is enabled, else the current one."""
        if self.history is None:
            return _join_fact_lookup(
                fact_name, df, raw_df, self.customers, "customer_id"
            )
        return self.history.attach(df, timestamp_col, raw_df)


def get_rentals_for_payments(sources: Sources, payments: DataFrame) -> DataFrame:
    """Return the latest source record of each rental referenced by ``payments``, which ``fact_rental`` may not reflect."""
    rental_records_df = prune_with_bitmap(
        sources["rental"].select(*RENTED_COPY_COLUMNS), payments, "rental_id"
    )
    return deduplicate_by_id("rental", rental_records_df).join(
        payments.select("rental_id").distinct(), "rental_id"
    )


def _join_fact_lookup(
    fact_name: str,
    df: DataFrame,
    raw_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
) -> DataFrame:
    return lookup_join(
        df,
        prune_to_batch_keys(lookup_df, raw_df, join_key),
        join_key,
        spread_by=f"{fact_name}_id",
        profile=raw_df,
    )


@dataclass(frozen=True)
class _CustomerVersions:
    dim_customer: DataFrame
    calendar: Calendar

    def attach(self, df: DataFrame, timestamp_col: str, raw_df: DataFrame) -> DataFrame:
        """Add the key of the customer version effective on the date of ``timestamp_col``; older rows get the first version.

        Null dates and dates before the calendar are clamped to its first day, so only unknown customers get a null key.
        """
        customers_df = prune_to_batch_keys(self.dim_customer, raw_df, "customer_id")
        first_day = self.calendar.first_day
        versions_df = backdate_first_versions(
            customers_df, "customer_id", first_day
        ).select("customer_id", "eff_start_date", "eff_end_date", "customer_key")
        as_of_date = F.greatest(day_of(timestamp_col), F.lit(first_day))
        joined_df = join_as_of(
            df, versions_df, "customer_id", as_of_date, self.calendar.span, raw_df
        )
        return joined_df.select(*df.columns, "customer_key")


def return_measures(day_rule: str) -> dict[str, Column]:
    """Build the rental fact columns derived from ``return_date_actual``; all are null while the rental is open."""
    actual_days = DAY_COUNT_RULES[day_rule]("rental_date_actual", "return_date_actual")
    expected_days = F.col("expected_duration_days")
    return {
        "return_date_key": date_key("return_date_actual"),
        "rental_duration_days": actual_days,
        "is_late_return": actual_days > expected_days,
        "days_overdue": days_overdue(actual_days, expected_days),
    }


def _validated_return_date(rental_date_col: str, settings: Settings) -> Column:
    """Return the source ``return_date``, or null if cleansing is enabled and it precedes the rental date."""
    return_date = F.col("return_date")
    return (
        F.when(return_date >= F.col(rental_date_col), return_date)
        if settings.cleanse
        else return_date
    )


def with_rental_measures(rentals: DataFrame, settings: Settings) -> DataFrame:
    """Add date keys, duration and late-return measures to source rentals that have ``expected_duration_days``."""
    dated_df = rentals.withColumns(
        {
            "rental_date_actual": F.col("rental_date"),
            "return_date_actual": _validated_return_date("rental_date", settings),
            "rental_date_key": date_key("rental_date"),
            "month_key": settings.calendar.month_partition("rental_date"),
            "rental_count": F.lit(1),
        }
    )
    return dated_df.withColumns(return_measures(settings.day_rule))


def rental_facts(resolved_df: DataFrame, settings: Settings) -> DataFrame:
    """Add measures to resolved rentals and conform them to the ``fact_rental`` schema."""
    return FACT_RENTAL.conform(with_rental_measures(resolved_df, settings))


def with_payment_measures(payments: DataFrame, settings: Settings) -> DataFrame:
    """Add the date key and measures to source payments. Null amounts become 0; all others are unchanged."""
    return payments.withColumns(
        {
            "payment_date_actual": F.col("payment_date"),
            "payment_date_key": date_key("payment_date"),
            "month_key": settings.calendar.month_partition("payment_date"),
            "payment_amount": null_to_zero("amount"),
            "payment_count": F.lit(1),
        }
    )


def build_payment_facts(resolved_df: DataFrame, settings: Settings) -> DataFrame:
    """Add measures to resolved payments and conform them to the ``fact_payment`` schema."""
    return FACT_PAYMENT.conform(with_payment_measures(resolved_df, settings))


def get_changed_returns(
    facts_df: DataFrame, rentals: DataFrame, settings: Settings
) -> DataFrame:
    """Return the stored facts whose return date differs in ``rentals``, with the new date and recomputed measures.

    ``rentals`` must have one row per id. A return date can also be reset to null; no other fact columns change.
    """
    returns_df = rentals.select("rental_id", "return_date")
    changed_df = (
        prune_to_batch_keys(facts_df, returns_df, "rental_id")
        .join(returns_df, "rental_id")
        .withColumn(
            "return_date", _validated_return_date("rental_date_actual", settings)
        )
        .filter(~F.col("return_date").eqNullSafe(F.col("return_date_actual")))
    )
    updated_df = changed_df.withColumn("return_date_actual", F.col("return_date"))
    return updated_df.withColumns(return_measures(settings.day_rule)).select(
        *facts_df.columns
    )
