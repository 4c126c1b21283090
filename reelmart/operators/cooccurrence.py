"""Exact co-occurrence counts for item pairs that share at least two baskets, for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.operators.joins import lookup_join

BLOCK_SIZE = 64


def find_frequent_pairs(
    basket_items_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share at least two baskets, with the count as ``baskets``.

    ``basket_items_df`` must be a materialized table of distinct ``basket`` and ``item`` pairs.

    Baskets larger than ``block_size`` use prefix filtering, as in set-similarity joins. A pair that occurs twice
    also occurs outside the largest basket of either item, so each item is excluded from its largest basket, which
    is only probed for pairs found elsewhere. A single very large basket therefore generates no candidate pairs.
    """
    sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets_df = materialize(sizes_df.filter(F.col("size") > block_size))
    if large_baskets_df.isEmpty():
        return _count_pairs(basket_items_df.withColumn("blocks", F.lit(1))).filter(
            "baskets >= 2"
        )

    sized_df = lookup_join(
        basket_items_df, large_baskets_df, "basket", spread_by="item"
    )
    large_basket_items_df = materialize(sized_df.filter(F.col("size").isNotNull()))
    largest_basket_df = materialize(
        large_basket_items_df.groupBy("item").agg(
            F.max(F.struct("size", "basket")).alias("last")
        )
    )
    prefix_df = lookup_join(
        sized_df, largest_basket_df, "item", spread_by="basket", profile=basket_items_df
    ).filter(~F.col("basket").eqNullSafe(F.col("last.basket")))
    pairs_df = _count_pairs(
        prefix_df.withColumn(
            "blocks", F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
        )
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        item_col = f"item_{side}"
        profile_df = basket_items_df.select(F.col("item").alias(item_col))
        pairs_df = lookup_join(
            pairs_df,
            largest_basket_df.toDF(item_col, f"last_{side}"),
            item_col,
            spread_by=f"item_{other_side}",
            profile=profile_df,
        )
    return _add_excluded_basket_counts(pairs_df, large_basket_items_df).filter(
        "baskets >= 2"
    )


def _count_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Count pairs, hash-partitioning each basket into ``blocks`` so a task handles two of its blocks at a time."""
    replicated_df = basket_items_df.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), F.col("blocks")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    low_block = F.least("own", "other").alias("low")
    high_block = F.greatest("own", "other").alias("high")
    block_pairs_df = replicated_df.groupBy("basket", low_block, high_block).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("item"))).alias(
            "left"
        ),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("item"))).alias(
            "right"
        ),
    )
    return (
        block_pairs_df.withColumn("x", F.explode("left"))
        .withColumn("y", F.explode("right"))
        .filter("low < high OR x < y")
        .groupBy(
            F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
        )
        .agg(F.count("*").alias("baskets"))
    )


def _add_excluded_basket_counts(
    pairs_df: DataFrame, large_basket_items_df: DataFrame
) -> DataFrame:
    """Add 1 to the count of each pair that also shares a basket excluded by the prefix filter.

    That can only be the smaller of the two items' largest baskets, so one lookup is enough.
    """
    probe_a = F.struct(
        F.col("last_a.basket").alias("basket"), F.col("item_b").alias("item")
    )
    probe_b = F.struct(
        F.col("last_b.basket").alias("basket"), F.col("item_a").alias("item")
    )
    probes_df = pairs_df.withColumn(
        "probe", F.when(F.col("last_a") <= F.col("last_b"), probe_a).otherwise(probe_b)
    )
    lookup_df = large_basket_items_df.select(
        F.struct("basket", "item").alias("probe"), F.lit(True).alias("shared")
    )
    total_baskets = F.col("baskets") + F.col("shared").isNotNull().cast("int")
    return probes_df.join(lookup_df, "probe", "left").select(
        "item_a", "item_b", total_baskets.alias("baskets")
    )
