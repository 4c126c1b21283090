"""Year-ahead forecast of daily revenue per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.functions.dates import day_of
from reelmart.operators.summaries import drill_across
from reelmart.plans.star import StarSchema
from reelmart.reports import measures as m

SEASON_EXTRACTORS = {"month_number": F.month, "day_of_week": F.dayofweek}
LEVEL_WINDOW_DAYS = 365


def revenue_forecast(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return forecast and actual revenue per store for each day of the calendar's final year.

    The forecast is the store's mean daily revenue in the previous year, multiplied by chain-wide seasonal
    factors for the month and the weekday. All of these are estimated from earlier years only.
    """
    star = StarSchema.open(spark, warehouse)
    horizon = star.calendar.final_year
    payment_date = day_of("payment_date_actual").alias("full_date")
    daily_df = materialize(
        star["fact_payment"]
        .groupBy("store_key", payment_date)
        .agg(m.sum_revenue("actual_revenue"), m.payments())
    )

    days_before_horizon = F.datediff(F.lit(horizon.first_day), "full_date")
    level_days = max(
        min(LEVEL_WINDOW_DAYS, (horizon.first_day - star.calendar.first_day).days), 1
    )
    levels_df = (
        daily_df.filter(days_before_horizon.between(1, level_days))
        .groupBy("store_key")
        .agg(
            (
                F.greatest(F.sum("actual_revenue"), F.lit(0)).cast("double")
                / level_days
            ).alias("forecast_revenue")
        )
    )
    demand_df = drill_across(
        star["dim_date"].filter(days_before_horizon > 0),
        "full_date",
        daily_df.groupBy("full_date").agg(*m.roll_up_counts("payment_count")),
    )

    stores_df = drill_across(
        star["dim_store"].select("store_key", "store_id"), "store_key", levels_df
    )
    forecast_df = drill_across(
        stores_df.withColumn("full_date", horizon.each_day()),
        ["store_key", "full_date"],
        daily_df,
    )
    for season_col, extract_season in SEASON_EXTRACTORS.items():
        forecast_df = (
            forecast_df.withColumn(season_col, extract_season("full_date"))
            .join(
                F.broadcast(_compute_seasonal_factors(demand_df, season_col)),
                season_col,
                "left",
            )
            .withColumn(
                "forecast_revenue",
                F.col("forecast_revenue") * F.coalesce("factor", F.lit(1.0)),
            )
            .drop("factor")
        )
    return forecast_df.select(
        "store_id",
        F.col("full_date").alias("forecast_date"),
        "actual_revenue",
        "forecast_revenue",
    )


def _compute_seasonal_factors(demand_df: DataFrame, season_col: str) -> DataFrame:
    """Compute the demand of each month or weekday relative to the yearly average.

    Uses the median across years and payment counts rather than amounts, so neither an opening year nor an
    outlier payment distorts the factor.
    """
    yearly_df = demand_df.groupBy("year", season_col).agg(
        F.avg("payment_count").alias("per_day")
    )
    relative_demand = F.try_divide(
        "per_day", F.avg("per_day").over(Window.partitionBy("year"))
    )
    return (
        yearly_df.withColumn("relative", relative_demand)
        .groupBy(season_col)
        .agg(F.median("relative").alias("factor"))
    )
