"""Standard reports and dashboard metrics.

They use only additive fact measures, so they return the same results on an ``AggregatedStarSchema``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import percentage, ratio
from reelmart.functions.text import month_label
from reelmart.operators.summaries import (
    drill_across,
    count_table_rows,
    combine_totals,
    top_n,
)
from reelmart.plans.model import STAR_TABLES
from reelmart.plans.star import StarSchema
from reelmart.reports import measures as m


def kpis(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return the six KPIs in one row. Dimension counts include inactive members."""
    star = StarSchema.open(spark, warehouse)
    return combine_totals(
        star["fact_payment"].agg(m.sum_revenue()),
        star["fact_rental"].agg(_count_rentals()),
        m.get_current_customers(star).agg(F.count("*").alias("total_customers")),
        star.films().agg(F.count("*").alias("total_films")),
        star["dim_store"].agg(F.count("*").alias("total_stores")),
        star["dim_staff"].agg(F.count("*").alias("total_staff")),
    )


def table_sizes(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return the row count of each of the twelve tables in a loaded warehouse."""
    star = StarSchema.open(spark, warehouse)
    return count_table_rows({table.name: star[table.name] for table in STAR_TABLES})


def monthly_revenue(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return revenue and payment count for each month with payments, in chronological order."""
    star = StarSchema.open(spark, warehouse)
    return (
        m.with_date_attributes(star, star["fact_payment"], "payment_date_key")
        .groupBy("year", "month_number", "month_name")
        .agg(
            month_label("year", "month_number").alias("month_label"),
            m.sum_revenue(),
            _count_payments(),
        )
        .orderBy("year", "month_number")
    )


def top_films_by_rentals(
    spark: SparkSession, warehouse: StarSchema | str, count: int = 10
) -> DataFrame:
    """Return the top titles by rental count. Films with the same title and category are grouped together."""
    star = StarSchema.open(spark, warehouse)
    films = m.aggregate_per_film(
        star.films("title", "category_name"), star["fact_rental"], _count_rentals()
    )
    titles = films.groupBy("title", "category_name").agg(
        *m.roll_up_counts("total_rentals")
    )
    return top_n(titles, count, F.desc("total_rentals"), "title", "category_name")


def top_films_by_revenue(
    spark: SparkSession, warehouse: StarSchema | str, count: int = 10
) -> DataFrame:
    """Return the top titles by revenue. Films with the same title and category are grouped together."""
    star = StarSchema.open(spark, warehouse)
    films = m.aggregate_per_film(
        star.films("title", "category_name"), star["fact_payment"], m.sum_revenue()
    )
    titles = films.groupBy("title", "category_name").agg(m.roll_up_revenue())
    return top_n(titles, count, F.desc("total_revenue"), "title", "category_name")


def revenue_by_category(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return revenue and payment count per primary category, highest revenue first."""
    star = StarSchema.open(spark, warehouse)
    return (
        m.aggregate_per_film(
            star.films("category_name"),
            star["fact_payment"],
            m.sum_revenue(),
            _count_payments(),
        )
        .groupBy("category_name")
        .agg(m.roll_up_revenue(), *m.roll_up_counts("payment_count"))
        .orderBy(F.desc("total_revenue"), "category_name")
    )


def store_performance(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return zero-filled rentals, revenue and payments for the inventory of each store with a known location."""
    star = StarSchema.open(spark, warehouse)
    stores = drill_across(
        m.with_location_attributes(star, star["dim_store"], "store_key"),
        "store_key",
        star["fact_rental"].groupBy("store_key").agg(_count_rentals()),
        star["fact_payment"]
        .groupBy("store_key")
        .agg(m.sum_revenue(), _count_payments("total_payments")),
    )
    columns = (
        "store_id",
        "city",
        "country",
        "total_rentals",
        "total_revenue",
        "total_payments",
    )
    return stores.select(*columns).orderBy(F.desc("total_revenue"), "store_id")


def top_customers(
    spark: SparkSession, warehouse: StarSchema | str, count: int = 10
) -> DataFrame:
    """Return the top customers by spend across all versions, with current location; exclude unknown locations."""
    star = StarSchema.open(spark, warehouse)
    spending = (
        star["fact_payment"]
        .groupBy("customer_id")
        .agg(m.sum_revenue("total_spent"), _count_payments())
    )
    customers = m.get_current_customers(star)
    with_location = m.with_location_attributes(
        star, spending.join(customers, "customer_id"), "customer_id", profile=customers
    )
    customer_totals = with_location.select(
        "customer_id", "full_name", "city", "country", "total_spent", "payment_count"
    )
    return top_n(
        customer_totals,
        count,
        F.desc("total_spent"),
        F.desc("payment_count"),
        "customer_id",
    )


def staff_performance(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return revenue and payments processed per staff member, with their home store, highest revenue first."""
    star = StarSchema.open(spark, warehouse)
    per_staff = (
        star["fact_payment"]
        .groupBy("staff_key")
        .agg(m.sum_revenue(), _count_payments("handled_payments"))
    )
    return (
        m.with_store_id(star, per_staff.join(star["dim_staff"], "staff_key"))
        .select(
            "staff_id", "full_name", "store_id", "total_revenue", "handled_payments"
        )
        .orderBy(F.desc("total_revenue"), "staff_id")
    )


def late_returns_by_category(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Compute the percentage of returned rentals that were late per category, highest first."""
    star = StarSchema.open(spark, warehouse)
    late_count = m.sum_fact_count(
        F.when(F.col("is_late_return"), F.col("rental_count")), "late_returns"
    )
    return (
        m.aggregate_per_film(
            star.films("category_name"),
            m.returned_rentals(star),
            _count_rentals(),
            late_count,
        )
        .groupBy("category_name")
        .agg(*m.roll_up_counts("total_rentals", "late_returns"))
        .withColumn(
            "late_return_percentage", percentage("late_returns", "total_rentals")
        )
        .orderBy(
            F.desc("late_return_percentage"), F.desc("late_returns"), "category_name"
        )
    )


def rental_duration_by_category(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Compute the average duration and days overdue of returned rentals per category, longest duration first."""
    star = StarSchema.open(spark, warehouse)
    duration_totals = (
        F.sum("rental_duration_days").alias("kept"),
        F.sum("days_overdue").alias("overdue"),
    )
    return (
        m.aggregate_per_film(
            star.films("category_name"),
            m.returned_rentals(star),
            _count_rentals(),
            *duration_totals,
        )
        .groupBy("category_name")
        .agg(*m.roll_up_counts("total_rentals", "kept", "overdue"))
        .select(
            "category_name",
            ratio("kept", "total_rentals").alias("avg_rental_duration_days"),
            ratio("overdue", "total_rentals").alias("avg_days_overdue"),
            "total_rentals",
        )
        .orderBy(F.desc("avg_rental_duration_days"), "category_name")
    )


def _count_rentals() -> Column:
    return m.sum_fact_count("rental_count", "total_rentals")


def _count_payments(name: str = "payment_count") -> Column:
    return m.sum_fact_count("payment_count", name)
