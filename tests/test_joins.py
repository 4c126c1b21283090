"""Tests that lookup joins preserve all rows and distribute skewed keys across tasks."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.operators.history import join_as_of
from reelmart.operators.joins import (
    fits_broadcast,
    salt_buckets_by_key,
    lookup_join,
    matching,
    prune_to_batch_keys,
)
from tests.support import configured, get_physical_plan, values

NUM_ROWS = 30_000


@pytest.fixture
def many_tasks(spark, no_broadcast):
    with configured(spark, {"spark.sql.shuffle.partitions": "20"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7, a third a null key, and the rest unique keys."""
    key = F.when(F.col("id") < NUM_ROWS / 3, 7).when(
        F.col("id") < 2 * NUM_ROWS / 3, F.col("id")
    )
    return spark.range(NUM_ROWS).select("id", key.alias("key"))


def largest_partition_fraction(df):
    return (
        max(
            values(
                df.groupBy(F.spark_partition_id()).agg(
                    F.count("*").alias("n"), F.max("name")
                ),
                "n",
            )
        )
        / NUM_ROWS
    )


def names(spark, count):
    return spark.range(count).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(spark, skewed, any_size, how):
    lookup_df = names(spark, NUM_ROWS // 2)
    assert values(
        lookup_join(skewed, lookup_df, "key", spread_by="id", how=how)
    ) == values(skewed.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_and_null_keys(spark, skewed, many_tasks):
    lookup_df = names(spark, NUM_ROWS)
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(
            lookup_join(skewed, lookup_df, "key", spread_by="id")
        )
        < 0.07
    )


def test_only_hot_keys_are_salted(skewed):
    assert values(
        skewed.filter(salt_buckets_by_key(skewed, ["key"]) > 1)
        .select("key")
        .distinct(),
        "key",
    ) == [7, None]


def test_uniform_keys_are_not_salted(spark):
    assert salt_buckets_by_key(spark.range(1000), ["id"]) is None


def test_broadcasts_only_tables_within_threshold(spark, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, names(spark, 1000), "key", spread_by="id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(skewed, names(spark, 10**9), "key", spread_by="id")
    )


def test_join_size_is_estimated_as_sum_of_inputs(spark):
    assert fits_broadcast(spark.range(10**5).join(spark.range(10**5), "id"))
    assert not fits_broadcast(spark.range(10**9).join(spark.range(10), "id", "left"))


def test_large_table_is_pruned_only_for_small_batch(spark):
    table_df = spark.range(10**7)
    assert values(prune_to_batch_keys(table_df, spark.range(3), "id"), "id") == [
        0,
        1,
        2,
    ]
    assert prune_to_batch_keys(table_df, spark.range(10**8), "id") is table_df


def test_prunes_by_id_range_when_batch_is_too_large_to_broadcast(spark, no_broadcast):
    table_df = spark.range(-(10**9), 10**9, 1000)
    batch_df = spark.range(-(10**9), -(10**9) + 1).union(
        spark.range(10**9 - 10**6, 10**9, 1000)
    )
    assert 1001 <= prune_to_batch_keys(table_df, batch_df, "id").count() < 1010
    assert matching(table_df, batch_df, ["id"]).count() == 1001
    extreme_ids_df = spark.range(1).select(
        F.explode(F.lit([-(2**63), 0, 2**63 - 1])).alias("id")
    )
    assert values(matching(table_df, extreme_ids_df, ["id"]), "id") == [0]
    assert matching(table_df, spark.range(1).filter("id > 5"), ["id"]).isEmpty()


def test_struct_join_key_uses_null_safe_field_equality(spark, any_size):
    key_schema = "key struct<x: string, y: string>"
    df = spark.createDataFrame(
        [(("a|", None), 1), (("a", "|"), 2), ((None, "a"), 3)], f"{key_schema}, id int"
    )
    lookup_df = spark.createDataFrame(
        [(("a|", None), 10), (("a", None), 20)], f"{key_schema}, hit int"
    )
    assert values(lookup_join(df, lookup_df, "key", spread_by="id"), "id", "hit") == [
        (1, 10),
        (2, None),
        (3, None),
    ]


def test_as_of_join_distributes_hot_key_with_many_versions(spark, skewed, many_tasks):
    def offset_to_date(offset):
        return F.date_add(F.lit(date(2005, 1, 1)), offset.cast("int"))

    facts_df = (
        skewed.fillna(7)
        .withColumn("offset", F.col("id") % 1000)
        .withColumn("moment", offset_to_date(F.col("offset")))
    )
    versions_df = spark.range(5, 1000).select(
        F.lit(7).cast("bigint").alias("key"),
        offset_to_date(F.col("id")).alias("eff_start_date"),
        F.when(F.col("id") < 999, offset_to_date(F.col("id") + 1)).alias(
            "eff_end_date"
        ),
        F.col("id").alias("name"),
    )
    joined_df = join_as_of(
        facts_df,
        materialize(versions_df),
        "key",
        "moment",
        (date(2005, 1, 10), date(2007, 9, 20)),
        facts_df,
    )
    expected = F.when((F.col("key") == 7) & (F.col("offset") >= 5), F.col("offset"))
    assert (
        joined_df.filter(F.col("name").eqNullSafe(expected)).count()
        == joined_df.count()
        == NUM_ROWS
    )
    assert largest_partition_fraction(joined_df) < 0.1
