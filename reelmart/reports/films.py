"""Reports on films and their categories, languages and actors."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import sum_money, null_to_zero, ratio
from reelmart.operators.joins import lookup_join
from reelmart.operators.summaries import drill_across, top_n
from reelmart.plans.star import StarSchema
from reelmart.reports import measures as m


def category_popularity(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return rental counts per primary category in descending order, including open rentals."""
    return _sum_rentals_by(
        _count_rentals_per_film(StarSchema.open(spark, warehouse), "category_name"),
        "category_name",
    )


def rentals_by_rating(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count rentals per audience rating; unrated films form a separate group."""
    return _sum_rentals_by(
        _count_rentals_per_film(StarSchema.open(spark, warehouse), "rating"), "rating"
    )


def rentals_by_language(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count rentals per language name; films with an unknown language form a separate group."""
    star = StarSchema.open(spark, warehouse)
    per_language = (
        _count_rentals_per_film(star, "language_key")
        .groupBy("language_key")
        .agg(*m.roll_up_counts("total_rentals"))
    )
    return _sum_rentals_by(
        per_language.join(star["dim_language"], "language_key", "left"), "language_name"
    )


def top_late_films(
    spark: SparkSession, warehouse: StarSchema | str, count: int = 10
) -> DataFrame:
    """Return the top films by number of late returns."""
    star = StarSchema.open(spark, warehouse)
    late_returns = star["fact_rental"].filter("is_late_return")
    films = m.aggregate_per_film(
        star.films("film_id", "title"), late_returns, m.rentals("late_returns")
    )
    return top_n(
        films.select("film_id", "title", "late_returns"),
        count,
        F.desc("late_returns"),
        "film_id",
    )


def rental_duration_by_film(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Compute the average duration in days of each film's returned rentals."""
    star = StarSchema.open(spark, warehouse)
    total_duration = F.sum("rental_duration_days").alias("kept")
    films = m.aggregate_per_film(
        star.films("film_id", "title"),
        m.returned_rentals(star),
        m.rentals("returned_rentals"),
        total_duration,
    )
    avg_duration = ratio("kept", "returned_rentals")
    return films.select(
        "film_id",
        "title",
        "returned_rentals",
        avg_duration.alias("avg_rental_duration_days"),
    )


def category_revenue_trend(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Return revenue per primary category and month."""
    star = StarSchema.open(spark, warehouse)
    payment_date = F.col("payment_date_actual")
    return (
        m.with_film_attributes(
            star, star["fact_payment"], "payment_id", "category_name"
        )
        .groupBy(
            "category_name",
            F.year(payment_date).alias("year"),
            F.month(payment_date).alias("month_number"),
        )
        .agg(m.sum_revenue())
    )


def film_cast_lists(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Return every film with a sorted array of its actors' full names, empty if it has no cast."""
    star = StarSchema.open(spark, warehouse)
    actor_names = star["dim_actor"].select("actor_key", "full_name")
    cast_lists = (
        lookup_join(
            star["bridge_film_actor"],
            actor_names,
            "actor_key",
            spread_by="film_key",
            how="inner",
        )
        .groupBy("film_key")
        .agg(
            F.count("*").alias("actor_count"),
            F.sort_array(F.collect_list("full_name")).alias("actor_names"),
        )
    )
    return (
        star.films("film_id", "title")
        .join(cast_lists, "film_key", "left")
        .select(
            "film_id",
            "title",
            null_to_zero("actor_count").alias("actor_count"),
            F.coalesce("actor_names", F.array()).alias("actor_names"),
        )
    )


def actor_popularity(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Count films and rentals per actor. Co-stars each get the full count, so the counts are not additive."""
    star = StarSchema.open(spark, warehouse)
    per_film = star["fact_rental"].groupBy("film_key").agg(m.rentals())
    per_actor = (
        lookup_join(
            star["bridge_film_actor"], per_film, "film_key", spread_by="actor_key"
        )
        .groupBy("actor_key")
        .agg(F.count("*").alias("films"), *m.roll_up_counts("total_rentals"))
    )
    actors = drill_across(star["dim_actor"], "actor_key", per_actor)
    return actors.select("actor_id", "full_name", "films", "total_rentals")


def revenue_for_actor_set(
    spark: SparkSession,
    warehouse: StarSchema | str,
    actor_ids: Collection[int] | None = None,
    count: int = 10,
) -> DataFrame:
    """Return yearly revenue and the portion from films featuring any of the actors, without double counting.

    If ``actor_ids`` is None, use the top ``count`` actors by number of films.
    """
    star = StarSchema.open(spark, warehouse)
    bridge = star["bridge_film_actor"]
    actors = star["dim_actor"]
    if actor_ids is None:
        film_counts = (
            bridge.groupBy("actor_key")
            .agg(F.count("*").alias("films"))
            .join(actors, "actor_key")
        )
        selected_actors = top_n(film_counts, count, F.desc("films"), "actor_id")
    else:
        selected_actors = actors.filter(F.col("actor_id").isin(list(actor_ids)))
    featured_films = bridge.join(
        F.broadcast(selected_actors.select("actor_key")), "actor_key", "left_semi"
    )
    featured_flags = (
        featured_films.select("film_key").distinct().withColumn("featured", F.lit(True))
    )
    return (
        star["fact_payment"]
        .groupBy("film_key", F.year("payment_date_actual").alias("year"))
        .agg(m.sum_revenue(), m.payments())
        .join(featured_flags, "film_key", "left")
        .groupBy("year")
        .agg(
            m.roll_up_revenue(),
            null_to_zero(
                F.sum(F.when(F.col("featured"), F.col("payment_count")))
            ).alias("featured_payments"),
            sum_money(F.when(F.col("featured"), F.col("total_revenue"))).alias(
                "featured_revenue"
            ),
        )
    )


def _count_rentals_per_film(star: StarSchema, attribute: str) -> DataFrame:
    return m.aggregate_per_film(star.films(attribute), star["fact_rental"], m.rentals())


def _sum_rentals_by(df: DataFrame, attribute: str) -> DataFrame:
    return (
        df.groupBy(attribute)
        .agg(*m.roll_up_counts("total_rentals"))
        .orderBy(F.desc("total_rentals"), attribute)
    )
