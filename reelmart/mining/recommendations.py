"""Recommend films that a customer has not rented yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.functions.dates import timestamp_literal
from reelmart.mining.film_groups import by_audience
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import with_row_numbers
from reelmart.plans.star import StarSchema

# Prior weight, in films, used to smooth each customer's preferences toward the overall preferences.
PRIOR_FILMS = 8.0
# The ranking positions a customer has seen are collected in pages of this size.
RANKING_PAGE_SIZE = 1000
# Id of the ranking of all films. Every other ranking uses the id of its film group.
OVERALL_RANKING_ID = -1


def film_recommendations(
    spark: SparkSession,
    warehouse: StarSchema | str,
    picks: int = 10,
    group_films: Callable[[StarSchema, DataFrame], DataFrame] = by_audience,
    chart_page: int = RANKING_PAGE_SIZE,
) -> DataFrame:
    """Return the top ``picks`` unseen films for each customer who rented before the calendar's final year.

    The score is the customer's preference for the film's group times the film's share of that group's renters.
    Groups, preferences and shares are all learned from rentals before the final year.

    The result is the exact top-k, computed without a customer-film cross join. Within a group, scores follow
    popularity, and no group has a lower weight than one the customer has never rented from. The candidates are
    therefore the first unseen films in the overall popularity ranking and in the ranking of each group they have
    rented from. For a customer who has seen n films in a ranking, these lie within the first ``n + picks``
    positions, and only the unseen positions are looked up.
    """
    star = StarSchema.open(spark, warehouse)
    training_df = star["fact_rental"].filter(
        F.col("rental_date_actual")
        < timestamp_literal(star.calendar.final_year.first_day)
    )
    interactions_df = materialize(
        training_df.select("customer_id", "film_key").distinct()
    )
    films_df = materialize(
        group_films(star, interactions_df).join(star.films("film_id"), "film_key")
    )

    rankings_df, totals_df = _build_popularity_rankings(films_df)
    seen_df = _explode_rankings(
        lookup_join(
            interactions_df,
            films_df.select("film_key", "film_group"),
            "film_key",
            spread_by="customer_id",
        )
    )
    positions_df = rankings_df.select("chart", "film_key", "position")
    seen_df = materialize(
        lookup_join(
            seen_df, positions_df, ["chart", "film_key"], spread_by="customer_id"
        )
    )
    candidates_df = _select_top_unseen(
        materialize(_build_customer_weights(seen_df, totals_df)),
        seen_df,
        picks,
        chart_page,
    )

    # If the customer has rented from a film's group, score it through that group's ranking, not the overall one.
    is_duplicate = (F.col("chart") == OVERALL_RANKING_ID) & F.array_contains(
        "tried_groups", F.col("film_group")
    )
    score_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "film_id")
    return (
        lookup_join(
            candidates_df,
            rankings_df,
            ["chart", "position"],
            spread_by="customer_id",
            how="inner",
        )
        .filter(~is_duplicate)
        .withColumn("score", F.col("renters") * F.col("weight"))
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("pick_rank"),
            "film_id",
            "score",
        )
        .filter(F.col("pick_rank") <= picks)
    )


def _explode_rankings(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "chart", F.explode(F.array(F.col("film_group"), F.lit(OVERALL_RANKING_ID)))
    )


def _build_popularity_rankings(films_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each film's zero-based ``position`` in its group and overall rankings, and ``chart_renters`` per ranking.

    All entries are numbered by one global sort key that Spark can split at any point, so no ranking has to fit
    in a single task.
    """
    max_renters, min_id, max_id = (
        value or 0
        for value in films_df.agg(
            F.max("renters"), F.min("film_id"), F.max("film_id")
        ).first()
    )
    entries_df = _explode_rankings(films_df).withColumn(
        "behind", max_renters - F.col("renters")
    )
    tiebreaker = (F.col("film_id").cast("double") - float(min_id)) / (
        2.0 * (max_id - min_id + 1)
    )
    keyed_df = entries_df.withColumn(
        "along",
        F.col("chart") * float(max_renters + 1)
        + F.col("behind")
        + F.least(tiebreaker, F.lit(0.5)),
    )
    numbered_df = materialize(
        with_row_numbers(
            keyed_df, "along", "number", ties=["chart", "behind", "film_id"]
        )
    )
    totals_df = numbered_df.groupBy("chart").agg(
        F.min("number").alias("top"), F.sum("renters").alias("chart_renters")
    )
    joined_df = lookup_join(numbered_df, totals_df, "chart", spread_by="film_key")
    rankings_df = joined_df.select(
        *films_df.columns, "chart", (F.col("number") - F.col("top")).alias("position")
    )
    return materialize(rankings_df), totals_df.drop("top")


def _build_customer_weights(seen_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Compute the number of films ``seen`` and the score ``weight`` per renter, for each customer and ranking."""
    customer_stats_df = seen_df.groupBy("customer_id", "chart").agg(
        F.count("*").alias("seen"), F.collect_set("film_group").alias("tried_groups")
    )
    overall_renters = (
        totals_df.filter(F.col("chart") == OVERALL_RANKING_ID)
        .select("chart_renters")
        .scalar()
    )
    preference = F.when(F.col("chart") == OVERALL_RANKING_ID, 0.0).otherwise(
        F.col("seen") / F.col("chart_renters")
    )
    joined_df = lookup_join(
        customer_stats_df, totals_df, "chart", spread_by="customer_id", how="inner"
    )
    return joined_df.withColumn("weight", preference + PRIOR_FILMS / overall_renters)


def _select_top_unseen(
    weights_df: DataFrame, seen_df: DataFrame, picks: int, page_size: int
) -> DataFrame:
    """Select the first ``picks`` unseen ``position`` values on each required page, per customer and ranking."""
    seen_by_page = seen_df.groupBy(
        "customer_id", "chart", F.floor(F.col("position") / page_size).alias("page")
    )
    max_position = F.col("seen") + picks - 1
    page_start = F.col("page") * page_size
    pages_df = weights_df.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.floor(max_position / page_size)))
    )
    pages_df = pages_df.join(
        seen_by_page.agg(F.collect_list("position").alias("taken")),
        ["customer_id", "chart", "page"],
        "left",
    )
    unseen_positions = F.array_except(
        F.sequence(page_start, F.least(page_start + page_size - 1, max_position)),
        F.coalesce("taken", F.array()),
    )
    return pages_df.withColumn(
        "position", F.explode(F.slice(unseen_positions, 1, picks))
    ).drop("taken")
