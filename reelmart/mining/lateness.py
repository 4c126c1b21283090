"""Predict at checkout whether a rental will be returned late."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.functions.dates import timestamp_literal
from reelmart.functions.numbers import null_to_zero
from reelmart.operators.joins import lookup_join
from reelmart.plans.star import StarSchema
from reelmart.reports import measures as m

# Prior weight, in rentals, used to smooth each customer's late rate toward the overall rate.
PRIOR_RENTALS = 4.0


def late_return_risk(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return the late-return probability and actual outcome of each rental in the calendar's final year.

    Fits a logistic regression on the customer's return history and the allowed rental duration, using rentals
    that were both made and returned before that year. Without training data, the probability is 0.5.
    """
    star = StarSchema.open(spark, warehouse)
    cutoff = timestamp_literal(star.calendar.final_year.first_day)
    rentals_df = materialize(
        star["fact_rental"].select(
            "rental_id",
            "customer_id",
            "expected_duration_days",
            "is_late_return",
            (F.col("rental_date_actual") >= cutoff).alias("held_out"),
            (F.col("return_date_actual") < cutoff).alias("back_in_time"),
        )
    )
    labeled_df = rentals_df.filter("back_in_time AND NOT held_out").withColumn(
        "label", F.col("is_late_return").cast("int")
    )
    customer_stats_df = materialize(
        labeled_df.groupBy("customer_id").agg(
            m.rentals("returns"), F.sum("label").alias("late")
        )
    )
    outcomes_df = labeled_df.groupBy(
        "customer_id", "expected_duration_days", "label"
    ).agg(m.rentals("weight"))
    holdout_df = lookup_join(
        rentals_df.filter("held_out"),
        customer_stats_df,
        "customer_id",
        spread_by="rental_id",
    )
    return holdout_df.select(
        "rental_id",
        "is_late_return",
        _fit_lateness_model(outcomes_df, customer_stats_df).alias("late_probability"),
    )


def _fit_lateness_model(outcomes_df: DataFrame, customer_stats_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression over a rental and its customer's statistics."""
    total_returns, total_late = customer_stats_df.agg(
        F.sum("returns"), F.sum("late")
    ).first()
    if not total_returns:
        return F.lit(0.5)
    overall_late_rate = total_late / total_returns
    if overall_late_rate in (0.0, 1.0):
        return F.lit(overall_late_rate)

    def build_features(return_count: Column, late_count: Column) -> list[Column]:
        smoothed_rate = (late_count + PRIOR_RENTALS * overall_late_rate) / (
            return_count + PRIOR_RENTALS
        )
        return [
            F.log(smoothed_rate / (1 - smoothed_rate)),
            F.col("expected_duration_days").cast("double"),
        ]

    # Avoid target leakage: like a new rental, a training rental must not count in its customer's statistics.
    leave_one_out_features = build_features(
        F.col("returns") - 1, F.col("late") - F.col("label")
    )
    training_df = outcomes_df.join(customer_stats_df, "customer_id").withColumn(
        "features", array_to_vector(F.array(*leave_one_out_features))
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        training_df
    )
    terms = zip(
        build_features(null_to_zero("returns"), null_to_zero("late")),
        model.coefficients,
        strict=True,
    )
    margin = sum(
        (feature * float(coefficient) for feature, coefficient in terms),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-margin))
