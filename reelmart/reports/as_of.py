"""Point-in-time reports that join payments to the customer version effective on the payment date.

For landed sources, these read every landed version of each customer. For a warehouse, they read the loaded payments
and the versions in ``dim_customer``: the full history if it was built with ``historic_customers``, otherwise the
history since its last full refresh.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import sum_money
from reelmart.operators.history import (
    filter_effective_versions,
    join_as_of,
    backdate_first_versions,
)
from reelmart.operators.joins import lookup_join
from reelmart.plans import members
from reelmart.plans.dimensions import CUSTOMER_HISTORY
from reelmart.plans.settings import Settings
from reelmart.plans.star import SourceStarSchema, StarSchema
from reelmart.reports import measures as m
from reelmart.sources.landing import Sources
from reelmart.sources.tables import get_latest_version


def point_in_time_join(
    spark: SparkSession,
    source: StarSchema | Sources | str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Join each payment to the customer version effective on its payment date, with nulls if none matches."""
    if star := _resolve_warehouse(spark, source):
        versions = filter_effective_versions(star["dim_customer"])
        settings = star.settings
        payments = profile_df = star["fact_payment"].withColumnRenamed(
            "payment_date_actual", "payment_date"
        )
    else:
        sources = Sources.open(spark, source)
        versions = CUSTOMER_HISTORY.versions(
            CUSTOMER_HISTORY.daily_states(sources["customer"])
        )
        payments = sources.current("payment")
        profile_df = sources["payment"]
    joined = join_as_of(
        payments,
        versions,
        "customer_id",
        "payment_date",
        settings.calendar.span,
        profile_df,
    )
    return joined.select(
        "payment_id", "customer_id", "eff_start_date", *CUSTOMER_HISTORY.tracked
    )


def revenue_by_historic_country(
    spark: SparkSession,
    source: StarSchema | Sources | str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return yearly revenue by the customer's country at payment time and by their current country.

    A payment that predates all versions of its customer is attributed to their earliest address.
    """
    if star := _resolve_warehouse(spark, source):
        profile_df = star["fact_payment"]
        countries = star["dim_location"].select("location_key", "country")
        versions = lookup_join(
            star["dim_customer"], countries, "location_key", spread_by="customer_id"
        )
    else:
        sources = Sources.open(spark, source)
        star = SourceStarSchema(sources, settings)
        profile_df = sources["payment"]
        history_spec = replace(
            CUSTOMER_HISTORY, tracked=("address_id",), overwritten=()
        )
        versions = history_spec.versions(history_spec.daily_states(sources["customer"]))
        countries = members.addresses(sources).select("address_id", "country")
        versions = lookup_join(
            versions,
            countries,
            "address_id",
            spread_by="customer_id",
            profile=sources["customer"],
        )
    address_history = _build_address_history(versions, star.calendar.first_day)
    date_range = star.calendar.span
    revenue_by_country_pair = (
        join_as_of(
            star["fact_payment"],
            address_history,
            "customer_id",
            "payment_date_actual",
            date_range,
            profile_df,
        )
        .groupBy(F.year("payment_date_actual").alias("year"), "then", "now")
        .agg(m.sum_revenue())
    )
    return (
        revenue_by_country_pair.unpivot(
            ["year", "total_revenue"], ["then", "now"], "when", "country"
        )
        .groupBy("year", "country")
        .agg(
            *(
                sum_money(
                    F.when(F.col("when") == attribution, F.col("total_revenue"))
                ).alias(f"revenue_{attribution}")
                for attribution in ("then", "now")
            )
        )
    )


def _resolve_warehouse(
    spark: SparkSession, source: StarSchema | Sources | str
) -> StarSchema | None:
    """Resolve ``source`` to a star schema, or return None if it refers to landed sources."""
    is_warehouse = isinstance(source, StarSchema) or (
        isinstance(source, str) and get_latest_version(spark, source)
    )
    return StarSchema.open(spark, source) if is_warehouse else None


def _build_address_history(versions: DataFrame, first_day: date) -> DataFrame:
    """Return each customer version with its country (``then``) and the customer's latest country (``now``)."""
    customer_window = Window.partitionBy("customer_id").orderBy("eff_start_date")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return backdate_first_versions(versions, "customer_id", first_day).select(
        "customer_id",
        "eff_start_date",
        "eff_end_date",
        F.col("country").alias("then"),
        F.last("country").over(unbounded_window).alias("now"),
    )
