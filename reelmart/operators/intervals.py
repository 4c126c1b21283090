"""Count overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import day_of


def peak_overlap(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, output_col: str
) -> DataFrame:
    """Return the maximum number of concurrent intervals per key. ``end`` is exclusive, and null means open-ended.

    Uses a sweep line over start and end events, partitioned by day to spread hot keys across tasks. Each day is
    reduced to its net change and intraday peak, and only these daily aggregates are accumulated per key.
    """
    deltas_df = (
        df.select(*keys, F.posexplode(F.array(start, end)).alias("is_end", "instant"))
        .filter(F.col("instant").isNotNull())
        .groupBy(*keys, "instant")
        .agg(F.sum(1 - 2 * F.col("is_end")).alias("step"))
        .withColumn("day", day_of("instant"))
    )
    intraday_window = (
        Window.partitionBy(*keys, "day")
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_df = (
        deltas_df.withColumn("rise", F.sum("step").over(intraday_window))
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("net"), F.max("rise").alias("rise"))
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    active_at_day_start = F.sum("net").over(cumulative_window) - F.col("net")
    return (
        daily_df.withColumn("peak", active_at_day_start + F.col("rise"))
        .groupBy(*keys)
        .agg(F.max("peak").alias(output_col))
    )
