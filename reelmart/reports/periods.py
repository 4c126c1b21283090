"""Time-based reports: activity and revenue by period, season and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import days_overdue
from reelmart.operators.summaries import drill_across, rollup_with_subtotals
from reelmart.plans.settings import DAY_COUNT_RULES
from reelmart.plans.star import StarSchema
from reelmart.reports import measures as m


def daily_activity(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return every calendar day with its attributes, rentals and revenue; days with no activity are zero-filled."""
    star = StarSchema.open(spark, warehouse)
    return drill_across(
        star["dim_date"],
        "date_key",
        star["fact_rental"]
        .groupBy(F.col("rental_date_key").alias("date_key"))
        .agg(m.rentals()),
        star["fact_payment"]
        .groupBy(F.col("payment_date_key").alias("date_key"))
        .agg(m.sum_revenue(), m.payments()),
    )


def rental_activity(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count rentals per day, week, month and year in one result. Weeks start on Monday and may span two years."""
    star = StarSchema.open(spark, warehouse)
    daily_rentals = _count_rentals_per_day(star).select(
        "total_rentals",
        F.col("full_date").alias("day"),
        *(
            F.trunc("full_date", grain).alias(grain)
            for grain in ("week", "month", "year")
        ),
    )
    periods = daily_rentals.unpivot("total_rentals", None, "grain", "period_start")
    return periods.groupBy("grain", "period_start").agg(
        *m.roll_up_counts("total_rentals")
    )


def revenue_by_period(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return revenue per month, with quarter and year subtotals and a grand total."""
    star = StarSchema.open(spark, warehouse)
    daily_revenue = (
        star["fact_payment"].groupBy("payment_date_key").agg(m.sum_revenue())
    )
    levels = {"year": "year", "quarter": "quarter", "month": "month_number"}
    return rollup_with_subtotals(
        m.with_date_attributes(star, daily_revenue, "payment_date_key"),
        levels,
        m.roll_up_revenue(),
    )


def seasonal_demand(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count rentals per calendar month across all years, with quarter subtotals and a grand total."""
    daily_rentals = _count_rentals_per_day(StarSchema.open(spark, warehouse))
    return rollup_with_subtotals(
        daily_rentals,
        {"quarter": "quarter", "month": "month_number"},
        *m.roll_up_counts("total_rentals"),
    )


def rental_return_weekdays(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Count rentals and late returns by rental and return weekday, using ``dim_date`` as a role-playing dimension.

    The return weekday is null for open rentals and for returns outside the calendar range.
    """
    star = StarSchema.open(spark, warehouse)
    rentals = star["fact_rental"]
    for role in ("rental", "return"):
        weekdays = (
            star["dim_date"]
            .select("date_key", "day_name")
            .toDF(f"{role}_date_key", f"{role}_day_name")
        )
        rentals = rentals.join(F.broadcast(weekdays), f"{role}_date_key", "left")
    return rentals.groupBy("rental_day_name", "return_day_name").agg(
        m.rentals(), m.count_late_returns()
    )


def lateness_by_day_rule(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Compare late returns and overdue days per store by day-count rule: 24-hour periods vs. calendar days."""
    star = StarSchema.open(spark, warehouse)
    overdue_by_rule = {
        rule: days_overdue(
            count_days("rental_date_actual", "return_date_actual"),
            "expected_duration_days",
        )
        for rule, count_days in DAY_COUNT_RULES.items()
    }
    per_store = (
        m.returned_rentals(star)
        .groupBy("store_key")
        .agg(
            m.rentals("returned_rentals"),
            *(
                F.count_if(days > 0).alias(f"late_{rule}")
                for rule, days in overdue_by_rule.items()
            ),
            *(
                F.sum(days).alias(f"overdue_{rule}")
                for rule, days in overdue_by_rule.items()
            ),
        )
    )
    return m.with_store_id(star, per_store).select("store_id", *per_store.columns[1:])


def _count_rentals_per_day(star: StarSchema) -> DataFrame:
    return m.with_date_attributes(
        star,
        star["fact_rental"].groupBy("rental_date_key").agg(m.rentals()),
        "rental_date_key",
    )
