"""Store, staff and inventory reports. Facts are attributed to the store that owns the rented copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import day_of, elapsed_days, timestamp_literal
from reelmart.functions.numbers import MONEY_TOTAL_TYPE, sum_money, percentage
from reelmart.functions.text import store_label
from reelmart.operators.intervals import peak_overlap
from reelmart.operators.summaries import (
    drill_across,
    union_with_label,
    rollup_with_subtotals,
)
from reelmart.plans.star import StarSchema
from reelmart.reports import measures as m
from reelmart.reports.standard import store_performance

# Inclusive upper bound of each aging bucket, in days overdue; anything higher is "over_90".
AGING_BUCKETS = {"not_due": 0, "1-7": 7, "8-30": 30, "31-90": 90}


def staff_workload(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count rentals and payments processed per staff member; staff with no activity are zero-filled."""
    star = StarSchema.open(spark, warehouse)
    staff = drill_across(
        star["dim_staff"],
        "staff_key",
        star["fact_rental"].groupBy("staff_key").agg(m.rentals()),
        star["fact_payment"].groupBy("staff_key").agg(m.payments("total_payments")),
    )
    return staff.select("staff_id", "full_name", "total_rentals", "total_payments")


def store_geography(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return store count, rentals and revenue per city, with country subtotals and a grand total."""
    totals = (
        F.count("*").alias("stores"),
        *m.roll_up_counts("total_rentals"),
        m.roll_up_revenue(),
    )
    return rollup_with_subtotals(
        store_performance(spark, warehouse),
        {"country": "country", "city": "city"},
        *totals,
    )


def store_revenue_attribution(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Compare each store's revenue from its own inventory with the revenue its staff processed for any store.

    The store and staff reports each use one attribution; ``revenue_taken_elsewhere`` shows why they differ.
    """
    star = StarSchema.open(spark, warehouse)
    home_stores = star["dim_staff"].select(
        "staff_key", F.col("store_key").alias("home_key")
    )
    revenue = (
        star["fact_payment"]
        .groupBy("staff_key", "store_key")
        .agg(m.sum_revenue())
        .join(home_stores, "staff_key")
    )
    cross_store_revenue = F.when(
        F.col("home_key") != F.col("store_key"), F.col("total_revenue")
    )
    return drill_across(
        star["dim_store"].select(
            "store_key", "store_id", store_label("store_id").alias("store_label")
        ),
        "store_key",
        revenue.groupBy("store_key").agg(
            sum_money("total_revenue").alias("copy_revenue")
        ),
        revenue.groupBy(F.col("home_key").alias("store_key")).agg(
            sum_money("total_revenue").alias("staff_revenue"),
            sum_money(cross_store_revenue).alias("revenue_taken_elsewhere"),
        ),
    ).drop("store_key")


def rentals_vs_revenue(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return rentals and revenue for every customer, film and store, scanning each fact table once."""
    star = StarSchema.open(spark, warehouse)
    keys = {"customer": "customer_id", "film": "film_key", "store": "store_key"}
    dimensions = {
        "customer": m.get_current_customers(star),
        "film": star.films("film_id"),
        "store": star["dim_store"],
    }
    members = {
        name: dimensions[name].select(key, f"{name}_id").toDF("key", "member_id")
        for name, key in keys.items()
    }

    def aggregate_per_member(
        facts: DataFrame, measure: Column, *input_columns: str
    ) -> DataFrame:
        projected = facts.select(
            *input_columns, *(F.col(key).alias(name) for name, key in keys.items())
        )
        unpivoted = projected.unpivot(
            list(input_columns), list(keys), "dimension_name", "key"
        )
        return unpivoted.groupBy("dimension_name", "key").agg(measure)

    member_totals = drill_across(
        union_with_label("dimension_name", members),
        ["dimension_name", "key"],
        aggregate_per_member(star["fact_rental"], m.rentals()),
        aggregate_per_member(star["fact_payment"], m.sum_revenue(), "payment_amount"),
    )
    return member_totals.drop("key")


def store_revenue_growth(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return revenue for every store and month, with year-to-date total, growth rates and monthly rank.

    Growth is null when the comparison month is before the calendar start or has zero revenue.
    """
    star = StarSchema.open(spark, warehouse)
    month_spine = star["dim_store"].select(
        "store_key", "store_id", star.calendar.each_month().alias("month_start")
    )
    month = F.trunc("payment_date_actual", "month").alias("month_start")
    monthly_revenue = (
        star["fact_payment"].groupBy("store_key", month).agg(m.sum_revenue("revenue"))
    )
    store_window = Window.partitionBy("store_id").orderBy("month_start")
    ytd_window = Window.partitionBy("store_id", F.year("month_start")).orderBy(
        "month_start"
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.lag("revenue", lag_months).over(store_window)
        return percentage(F.col("revenue") - prior_revenue, prior_revenue)

    return (
        drill_across(month_spine, ["store_key", "month_start"], monthly_revenue)
        .withColumns(
            {"monthly_growth": compute_growth(1), "yearly_growth": compute_growth(12)}
        )
        .withColumn(
            "year_to_date", F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn(
            "store_rank",
            F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("revenue"))),
        )
        .select(
            "store_id",
            "month_start",
            "revenue",
            "year_to_date",
            "monthly_growth",
            "yearly_growth",
            "store_rank",
        )
    )


def daily_rentals_out(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count rentals started, returned and still open at end of day, for every store and day.

    Each rental expands to two events rather than a row per open day; the running sum is over daily totals.
    """
    star = StarSchema.open(spark, warehouse)
    event_dates = F.array(day_of("rental_date_actual"), day_of(_valid_return_date()))
    events = star["fact_rental"].select(
        "store_key", F.posexplode(event_dates).alias("is_return", "snapshot_date")
    )
    daily_counts = events.groupBy("store_key", "snapshot_date").agg(
        F.count_if(F.col("is_return") == 0).alias("started"),
        F.count_if(F.col("is_return") == 1).alias("returned"),
    )
    date_spine = star["dim_store"].select(
        "store_key", "store_id", star.calendar.each_day().alias("snapshot_date")
    )
    cumulative_window = (
        Window.partitionBy("store_key")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return drill_across(
        date_spine, ["store_key", "snapshot_date"], daily_counts
    ).select(
        "store_id",
        "snapshot_date",
        "started",
        "returned",
        F.sum(F.col("started") - F.col("returned"))
        .over(cumulative_window)
        .alias("out_at_close"),
    )


def overdue_aging(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return open rentals and replacement cost at risk per store and aging bucket, as of calendar end."""
    star = StarSchema.open(spark, warehouse)
    open_rentals = star["fact_rental"].filter(F.col("return_date_actual").isNull())
    overdue_days = elapsed_days(
        "rental_date_actual", timestamp_literal(star.calendar.day_after)
    ) - F.col("expected_duration_days")
    bucket = F.coalesce(
        *(
            F.when(overdue_days <= max_days, name)
            for name, max_days in AGING_BUCKETS.items()
        ),
        F.lit("over_90"),
    )
    per_bucket = (
        m.with_film_attributes(star, open_rentals, "rental_id", "replacement_cost")
        .groupBy("store_key", bucket.alias("age_band"))
        .agg(
            m.rentals("open_rentals"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("replacement_cost").alias("cost_at_risk"),
        )
    )
    return m.with_store_id(star, per_bucket).select(
        "store_id", "age_band", "open_rentals", "customers", "cost_at_risk"
    )


def film_stock_pressure(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count copies, never-rented copies, rentals and peak concurrent rentals per film and store."""
    star = StarSchema.open(spark, warehouse)
    group_keys = ["film_key", "store_key"]
    facts = star["fact_rental"]
    inventory = (
        drill_across(
            star["film_copy"],
            "inventory_id",
            facts.groupBy("inventory_id").agg(m.rentals()),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("total_rentals") == 0).alias("idle_copies"),
            *m.roll_up_counts("total_rentals"),
        )
    )
    peaks = peak_overlap(
        facts, group_keys, F.col("rental_date_actual"), _valid_return_date(), "peak_out"
    )
    per_film_store = drill_across(inventory, group_keys, peaks).join(
        star.films("film_id"), "film_key"
    )
    measure_columns = ("copies", "idle_copies", "total_rentals", "peak_out")
    return m.with_store_id(star, per_film_store).select(
        "film_id", "store_id", *measure_columns
    )


def _valid_return_date() -> Column:
    """Get the return timestamp, or null if it precedes the rental timestamp."""
    return F.when(
        F.col("return_date_actual") >= F.col("rental_date_actual"),
        F.col("return_date_actual"),
    )
