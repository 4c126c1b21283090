"""Customer reports. Facts are aggregated across all versions of a customer and shown with current attributes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.functions.dates import day_of
from reelmart.functions.numbers import percentage, ratio
from reelmart.operators.numbering import exact_cut_points
from reelmart.operators.summaries import drill_across, top_n, rollup_with_subtotals
from reelmart.plans.star import StarSchema
from reelmart.reports import measures as m
from reelmart.session import run_together

SCORE_BANDS = 5


def top_renters(
    spark: SparkSession, warehouse: StarSchema | str, count: int = 10
) -> DataFrame:
    """Return the top customers by rental count."""
    star = StarSchema.open(spark, warehouse)
    return _rank_top_customers_by_rentals(
        star, star["fact_rental"], "total_rentals", count
    )


def top_late_customers(
    spark: SparkSession, warehouse: StarSchema | str, count: int = 10
) -> DataFrame:
    """Return the top customers by number of late returns."""
    star = StarSchema.open(spark, warehouse)
    return _rank_top_customers_by_rentals(
        star, star["fact_rental"].filter("is_late_return"), "late_returns", count
    )


def customer_frequency(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return each customer's rental count, number of days with a rental and average days between rentals."""
    star = StarSchema.open(spark, warehouse)
    daily_rentals = (
        star["fact_rental"]
        .groupBy("customer_id", day_of("rental_date_actual").alias("day"))
        .agg(m.rentals("n"))
    )
    return daily_rentals.groupBy("customer_id").agg(
        F.sum("n").alias("total_rentals"),
        F.count("*").alias("active_days"),
        ratio(F.datediff(F.max("day"), F.min("day")), F.sum("n") - 1).alias(
            "avg_gap_days"
        ),
    )


def customer_geography(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count renting customers and their rentals by current city, with country subtotals and a grand total."""
    star = StarSchema.open(spark, warehouse)
    per_location = (
        star["fact_rental"]
        .groupBy("customer_id")
        .agg(m.rentals())
        .join(m.get_current_customers(star), "customer_id")
        .groupBy("location_key")
        .agg(F.count("*").alias("customers"), *m.roll_up_counts("total_rentals"))
    )
    locations = per_location.join(star["dim_location"], "location_key")
    return rollup_with_subtotals(
        locations,
        {"country": "country", "city": "city"},
        *m.roll_up_counts("customers", "total_rentals"),
    )


def compute_customer_activity(star: StarSchema) -> DataFrame:
    """Compute ``recency_days`` (as of calendar end), ``total_rentals`` and ``total_spent`` per renting customer."""
    recency = F.datediff(F.lit(star.calendar.day_after), F.max("rental_date_actual"))
    renters = (
        star["fact_rental"]
        .groupBy("customer_id")
        .agg(recency.alias("recency_days"), m.rentals())
    )
    spending = (
        star["fact_payment"].groupBy("customer_id").agg(m.sum_revenue("total_spent"))
    )
    return drill_across(renters, "customer_id", spending)


def customer_value_scores(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Score each renting customer from 1 to 5 on recency, frequency and spend (RFM).

    A score is 1 plus the number of full quintiles of customers that rank strictly lower, so ties get the
    same score. Scoring against four exact cut points per measure avoids a global sort.
    """
    activity = materialize(compute_customer_activity(StarSchema.open(spark, warehouse)))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_rentals"),
        "spend_score": F.col("total_spent"),
    }
    cut_points = run_together(
        spark,
        (
            partial(exact_cut_points, activity, metric, SCORE_BANDS)
            for metric in metrics.values()
        ),
    )

    def score(metric: Column, points: list) -> Column:
        return sum(((metric > point).cast("int") for point in points), F.lit(1))

    return activity.withColumns(
        {
            name: score(metrics[name], points)
            for name, points in zip(metrics, cut_points, strict=True)
        }
    )


def cohort_retention(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by month of first rental."""
    star = StarSchema.open(spark, warehouse)
    # The collected set is bounded by the number of months in the calendar, regardless of rental count.
    months = F.collect_set(F.trunc("rental_date_actual", "month")).alias("months")
    customers = star["fact_rental"].groupBy("customer_id").agg(months)
    active_months = customers.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    years_since = F.year("month") - F.year("cohort_month")
    months_since = years_since * 12 + F.month("month") - F.month("cohort_month")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention_percentage", percentage("active_customers", "cohort_size")
        )
    )


def _rank_top_customers_by_rentals(
    star: StarSchema, facts: DataFrame, measure: str, count: int
) -> DataFrame:
    top_customers = top_n(
        facts.groupBy("customer_id").agg(m.rentals(measure)),
        count,
        F.desc(measure),
        "customer_id",
    )
    with_names = m.get_current_customers(star).join(
        F.broadcast(top_customers), "customer_id"
    )
    return top_n(
        with_names.select("customer_id", "full_name", measure),
        count,
        F.desc(measure),
        "customer_id",
    )
