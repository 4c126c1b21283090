"""Streaming job that matches payments to rentals, regardless of which arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import sum_money, null_to_zero
from reelmart.loads.facts import append_to_ledger
from reelmart.operators.joins import salt_buckets_by_key, matching
from reelmart.operators.sizing import estimate_small_task_count
from reelmart.operators.summaries import union_all
from reelmart.sources.tables import TableLayout, TableSet
from reelmart.streaming.runner import merge_stream, read_source_stream

MATCHES_TABLE = "payment_matches"
NO_RENTAL = "no_rental"


def merge_matches(tables: TableSet, batch: DataFrame) -> None:
    """Merge a batch into the per-rental totals. Rows with a null ``payment_id`` are rentals; the rest are payments."""
    is_payment = F.col("payment_id").isNotNull()
    new_payments_df = append_to_ledger(tables, batch.filter(is_payment))
    input_dfs = [
        new_payments_df.select(
            "rental_id",
            F.lit(1).alias("payment_count"),
            F.col("amount").alias("paid_amount"),
        ),
        batch.filter(~is_payment).select("rental_id", F.lit(True).alias("rental_seen")),
    ]
    if MATCHES_TABLE in tables:
        existing_df = matching(tables[MATCHES_TABLE], batch, ["rental_id"])
        input_dfs.append(
            existing_df.withColumn("rental_seen", F.col("status") != NO_RENTAL)
        )
    total_paid = sum_money("paid_amount")
    status = (
        F.when(F.count_if("rental_seen") == 0, NO_RENTAL)
        .when(total_paid > 0, "paid")
        .otherwise("unpaid")
    )
    matches_df = (
        _repartition_large_batch(union_all(input_dfs), batch)
        .groupBy("rental_id")
        .agg(
            null_to_zero(F.sum("payment_count")).alias("payment_count"),
            total_paid.alias("paid_amount"),
            status.alias("status"),
        )
    )
    tables.upsert(
        MATCHES_TABLE,
        tables.stage(matches_df),
        ["rental_id"],
        TableLayout(cluster_by=["rental_id"]),
    )


def _repartition_large_batch(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Repartition a large batch by ``rental_id`` before aggregation.

    Ids compress so well that one file split can hold millions of rentals, and map-side aggregation would keep a total
    for each. Hot keys are salted by input partition id and aggregated in two stages.
    """
    num_partitions = estimate_small_task_count(df)
    if num_partitions is None:
        return df
    salt_buckets = salt_buckets_by_key(batch, ["rental_id"])
    if salt_buckets is None:
        return df.repartition(num_partitions, "rental_id")
    return df.withColumn("_lane", F.spark_partition_id() % salt_buckets).repartition(
        num_partitions, "rental_id", "_lane"
    )


def stream_payment_matching(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain payment totals and a status (``paid``, ``unpaid`` or ``no_rental``) for each rental id in either stream."""
    payment_stream = read_source_stream(
        spark, source, "payment", files_per_batch
    ).filter(F.col("rental_id").isNotNull())
    rental_stream = read_source_stream(spark, source, "rental", files_per_batch).select(
        "rental_id"
    )
    return merge_stream(
        union_all([payment_stream, rental_stream]), merge_matches, target, MATCHES_TABLE
    )
