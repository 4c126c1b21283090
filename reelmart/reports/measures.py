"""Measures and joins shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import sum_money, null_to_zero
from reelmart.operators.joins import lookup_join
from reelmart.plans.star import StarSchema


def rentals(name: str = "total_rentals") -> Column:
    """Count the rentals in a group."""
    return F.count("*").alias(name)


def count_late_returns() -> Column:
    """Count the late returns in a group; open rentals do not count as late."""
    return F.count_if("is_late_return").alias("late_returns")


def payments(name: str = "payment_count") -> Column:
    """Count the payments in a group."""
    return F.count("*").alias(name)


def sum_revenue(name: str = "total_revenue") -> Column:
    """Sum the payment amounts in a group, including refunds."""
    return sum_money("payment_amount").alias(name)


def sum_fact_count(count_column: Column | str, name: str) -> Column:
    """Sum ``rental_count`` or ``payment_count``; unlike a row count, this also works on pre-aggregated facts."""
    return null_to_zero(F.sum(count_column)).alias(name)


def roll_up_counts(*columns: str) -> list[Column]:
    """Sum counts from a finer grain, preserving their column names."""
    return [F.sum(column).alias(column) for column in columns]


def roll_up_revenue(name: str = "total_revenue") -> Column:
    """Sum revenue from a finer grain."""
    return sum_money(name).alias(name)


def returned_rentals(star: StarSchema) -> DataFrame:
    """Filter the rental facts to those with a return date."""
    return star["fact_rental"].filter(F.col("return_date_actual").isNotNull())


def get_current_customers(star: StarSchema) -> DataFrame:
    """Return the current version of each customer."""
    return star["dim_customer"].filter("is_current")


def aggregate_per_film(
    films: DataFrame, facts: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` per film and join to ``films``, dropping films with no facts."""
    return facts.groupBy("film_key").agg(*measures).join(films, "film_key")


def with_film_attributes(
    star: StarSchema, facts: DataFrame, row_id: str, *attributes: str
) -> DataFrame:
    """Join film attributes to row-level facts, for measures that cannot be pre-aggregated per film.

    The films with the most copies are assumed to be the hot keys.
    """
    return lookup_join(
        facts,
        star.films(*attributes),
        "film_key",
        spread_by=row_id,
        how="inner",
        profile=star["film_copy"],
    )


def with_date_attributes(star: StarSchema, df: DataFrame, date_key: str) -> DataFrame:
    """Join the date dimension on ``date_key``. It has one row per day, so it is safe to broadcast."""
    return df.join(
        F.broadcast(star["dim_date"].withColumnRenamed("date_key", date_key)), date_key
    )


def with_location_attributes(
    star: StarSchema, df: DataFrame, row_id: str, profile: DataFrame | None = None
) -> DataFrame:
    """Add ``city`` and ``country`` to stores or customers, dropping rows with an unknown location."""
    locations = star["dim_location"].select("location_key", "city", "country")
    return lookup_join(
        df, locations, "location_key", spread_by=row_id, how="inner", profile=profile
    )


def with_store_id(star: StarSchema, df: DataFrame) -> DataFrame:
    """Add ``store_id`` to rows already aggregated by ``store_key``."""
    return df.join(star["dim_store"].select("store_key", "store_id"), "store_key")
