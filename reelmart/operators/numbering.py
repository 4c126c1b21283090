"""Global row numbers and prefix sums that avoid shuffling all rows to a single partition."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelmart.operators.joins import fits_broadcast


def with_prefix_sum(
    rows: DataFrame,
    order_col: str,
    weight: Column,
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight``, ordered by the numeric ``order_col`` and then the ``ties`` columns.

    One pass range-partitions the rows and collects only the per-range totals. Each row's result is the total of
    the preceding ranges plus a window sum within its own range. The boundaries are fixed in the plan, so task
    retries are deterministic. Input small enough to broadcast is treated as a single range; larger input is
    read more than once, so materialize it first if it is expensive to compute.
    """
    positioned_df = rows.withColumn("_position", F.col(order_col).cast("double"))
    ranges = (
        []
        if fits_broadcast(rows)
        else _compute_balanced_ranges(
            positioned_df.select("_position", weight.alias("_weight"))
        )
    )
    range_starts = [start for start, _ in ranges] or [-sys.float_info.max]
    cumulative_totals = accumulate((total for _, total in ranges), initial=0)
    offsets = F.expr(f"array(0L, {', '.join(map(str, cumulative_totals))})")
    bucketed_df = Bucketizer(
        splits=[-inf, *range_starts, inf], inputCol="_position", outputCol="_range"
    ).transform(positioned_df)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(order_col, *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        offsets[F.col("_range").cast("int")]
        + F.sum(weight).over(running_window)
        - weight
    )
    return bucketed_df.select(*rows.columns, prefix_sum.alias(output_col))


def with_row_numbers(
    rows: DataFrame,
    order_col: str,
    output_col: str,
    after: int = 0,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1`` by ascending ``order_col``, regardless of partitioning."""
    indexed_df = with_prefix_sum(rows, order_col, F.lit(1), output_col, ties)
    return indexed_df.withColumn(output_col, F.col(output_col) + (after + 1))


def exact_cut_points(rows: DataFrame, value: Column, bands: int) -> list:
    """Return the ``bands - 1`` exact quantile boundaries of ``value``, or an empty list for empty input.

    A value exceeds the k-th boundary if and only if at least ``k / bands`` of all rows are smaller than it.
    """
    counts_df = rows.groupBy(value.alias("value")).agg(F.count("*").alias("rows"))
    row_count = rows.count()
    boundary_ranks = [-(-band * row_count // bands) for band in range(1, bands)]
    cumulative_df = with_prefix_sum(counts_df, "value", F.col("rows"), "before")
    covered_ranks = F.filter(
        F.lit(boundary_ranks),
        lambda rank: (rank > F.col("before"))
        & (rank <= F.col("before") + F.col("rows")),
    )
    return sorted(
        row.value
        for row in cumulative_df.select("value", F.explode(covered_ranks)).collect()
    )


def largest_key(rows: DataFrame, key: str) -> int:
    """Return the maximum value of the ``key`` column, or 0 if there is none."""
    return rows.agg(F.max(key)).first()[0] or 0


def _compute_balanced_ranges(weights_df: DataFrame) -> list[Row]:
    """Return the minimum position and total weight of each range partition, sorted by position."""
    grouped_by_range = weights_df.repartitionByRange("_position").groupBy(
        F.spark_partition_id().alias("range")
    )
    return sorted(
        grouped_by_range.agg(F.min("_position"), F.sum("_weight"))
        .drop("range")
        .collect()
    )
