"""Graph and co-occurrence analyses: customer households, films rented together and actor centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.functions.numbers import null_to_zero
from reelmart.operators.affiliation import (
    page_rank,
    count_distinct_neighbors,
    with_group_sizes,
)
from reelmart.operators.components import connected_components
from reelmart.operators.cooccurrence import find_frequent_pairs
from reelmart.operators.joins import lookup_join
from reelmart.plans.star import StarSchema
from reelmart.sources.landing import Sources


def customer_households(spark: SparkSession, source: Sources | str) -> DataFrame:
    """Group accounts that ever shared an address or an email, directly or transitively.

    Emails are trimmed and lowercased before matching, and those without an ``@`` are ignored. The household
    id is the smallest customer id in the household.
    """
    sources = Sources.open(spark, source)
    normalized_email = F.when(F.col("email").contains("@"), F.lower(F.trim("email")))
    # An address id has no "@", so it cannot collide with an email.
    contact = F.explode(
        F.array(F.col("address_id").cast("string"), normalized_email)
    ).alias("contact")
    contacts_df = sources["customer"].select("customer_id", contact).dropna().distinct()
    # Link each customer to the contact's smallest customer id, which needs only one edge per customer.
    id_ranges_df = contacts_df.groupBy("contact").agg(
        F.min("customer_id").alias("first"), F.max("customer_id").alias("last")
    )
    edges_df = lookup_join(
        contacts_df,
        id_ranges_df.filter("first < last"),
        "contact",
        spread_by="customer_id",
        how="inner",
    )
    components_df = connected_components(edges_df.select("customer_id", "first"))
    households_df = components_df.groupBy("component").agg(
        F.min("node").alias("household_id"), F.count("*").alias("size")
    )
    assignments_df = lookup_join(
        components_df, households_df, "component", spread_by="node"
    ).withColumnRenamed("node", "customer_id")
    return (
        sources.ids("customer")
        .join(assignments_df, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("household_id", "customer_id").alias("household_id"),
            F.coalesce("size", F.lit(1)).alias("household_size"),
        )
    )


def films_rented_together(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Return the film pairs that co-occur in at least two checkouts, with their lift.

    A checkout is the set of rentals with the same customer, store and timestamp.
    """
    star = StarSchema.open(spark, warehouse)
    checkout_key = F.struct("customer_id", "store_key", "rental_date_actual").alias(
        "basket"
    )
    basket_items_df = materialize(
        star["fact_rental"]
        .select(checkout_key, F.col("film_key").alias("item"))
        .distinct()
    )
    film_counts_df = (
        basket_items_df.groupBy(F.col("item").alias("film_key"))
        .count()
        .join(star.films("film_id"), "film_key")
    )
    pairs_df = find_frequent_pairs(basket_items_df)
    for side, other_side in (("a", "b"), ("b", "a")):
        item_col = f"item_{side}"
        film_lookup_df = film_counts_df.select(
            F.col("film_key").alias(item_col), F.struct("film_id", "count").alias(side)
        )
        pairs_df = lookup_join(
            pairs_df,
            film_lookup_df,
            item_col,
            spread_by=f"item_{other_side}",
            profile=basket_items_df.toDF("basket", item_col),
        )
    film_a = F.least("a", "b")
    film_b = F.greatest("a", "b")
    total_checkouts = basket_items_df.agg(F.count_distinct("basket")).scalar()
    return pairs_df.select(
        film_a["film_id"].alias("film_id_a"),
        film_b["film_id"].alias("film_id_b"),
        F.col("baskets").alias("pair_checkouts"),
        film_a["count"].alias("checkouts_a"),
        film_b["count"].alias("checkouts_b"),
        (
            F.col("baskets").cast("double")
            * total_checkouts
            / (film_a["count"].cast("double") * film_b["count"])
        ).alias("lift"),
    )


def actor_influence(
    spark: SparkSession,
    warehouse: StarSchema | str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each actor's co-star count and PageRank, with edges weighted by the number of shared films."""
    star = StarSchema.open(spark, warehouse)
    actors_df = star["dim_actor"].select("actor_id", F.col("actor_key").alias("member"))
    memberships_df = with_group_sizes(
        star["bridge_film_actor"].select("film_key", "actor_key")
    )
    scores_df, isolated_score = page_rank(
        memberships_df, actors_df.count(), iterations, damping
    )
    return (
        actors_df.join(count_distinct_neighbors(memberships_df), "member", "left")
        .join(scores_df, "member", "left")
        .select(
            "actor_id",
            null_to_zero("partners").alias("co_stars"),
            F.coalesce("score", F.lit(isolated_score)).alias("influence"),
        )
    )
