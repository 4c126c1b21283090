"""Strategies for grouping films by customer preference.

Each takes the star schema and the distinct (``customer_id``, ``film_key``) pairs to train on, and returns one
row per film in those pairs with its ``renters`` count and its ``film_group``, a non-negative integer.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.operators.joins import lookup_join
from reelmart.plans.star import StarSchema

NUM_GROUPS = 16
EMBEDDING_COLUMNS = tuple(f"axis_{index}" for index in range(16))
SMOOTHING_PASSES = 3


def by_category(star: StarSchema, seen: DataFrame) -> DataFrame:
    """Group films by primary category, which works better than learned clusters when rental data is sparse."""
    renter_counts_df = seen.groupBy("film_key").agg(F.count("*").alias("renters"))
    return renter_counts_df.join(
        star.films("category_key").withColumnRenamed("category_key", "film_group"),
        "film_key",
    )


def by_audience(star: StarSchema, seen: DataFrame) -> DataFrame:
    """Group films rented by the same customers using power iteration clustering (Lin and Cohen, ICML 2010).

    Each film starts with a pseudo-random embedding. Each pass sets a customer's embedding to the mean of their
    films' and a film's to the mean of its renters', so films with a shared audience converge. K-means then
    clusters the centered, normalized embeddings.
    """
    initial_embedding = (
        F.signum(F.xxhash64("film_id", F.lit(column))).alias(column)
        for column in EMBEDDING_COLUMNS
    )
    film_embeddings_df = star.films("film_id").select("film_key", *initial_embedding)
    mean_exprs = [F.avg(column).alias(column) for column in EMBEDDING_COLUMNS]
    for _ in range(SMOOTHING_PASSES):
        customer_embeddings_df = (
            lookup_join(seen, film_embeddings_df, "film_key", spread_by="customer_id")
            .groupBy("customer_id")
            .agg(*mean_exprs)
        )
        renters_by_film = lookup_join(
            seen, customer_embeddings_df, "customer_id", spread_by="film_key"
        ).groupBy("film_key")
        film_embeddings_df = materialize(
            renters_by_film.agg(F.count("*").alias("renters"), *mean_exprs)
        )

    centroid = film_embeddings_df.agg(
        *(
            F.sum(F.col(column) * F.col("renters")) / F.sum("renters")
            for column in EMBEDDING_COLUMNS
        )
    ).first()
    if centroid[0] is None:
        return film_embeddings_df.select(
            "film_key", "renters", F.lit(0).alias("film_group")
        )
    centered_vector = array_to_vector(
        F.array(
            *(
                F.col(column) - mean
                for column, mean in zip(EMBEDDING_COLUMNS, centroid, strict=True)
            )
        )
    )
    normalized_df = Normalizer(inputCol="offset", outputCol="features").transform(
        film_embeddings_df.withColumn("offset", centered_vector)
    )
    # Only the row solver handles having fewer distinct points than clusters.
    k_means = KMeans(
        k=NUM_GROUPS,
        weightCol="renters",
        predictionCol="film_group",
        maxIter=10,
        seed=1,
        solver="row",
    )
    return (
        k_means.fit(normalized_df)
        .transform(normalized_df)
        .select("film_key", "renters", "film_group")
    )
