"""Deduplication operators that keep one row per key.

These use aggregations rather than window functions, so each task pre-aggregates its rows before the shuffle
and the rows of a hot key are never collected in a single partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sieve import build_id_bitmap, sieve


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_skipped_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key. Tied rows must be exact duplicates.

    Each column is aggregated separately, so Spark can prune unused columns from the scan and the shuffle.
    """
    agg_exprs = [
        F.expr(f"max_by(`{column}`, `{order_col}`) AS `{column}`")
        for column in df.columns
        if column not in keys
    ]
    if count_skipped_as is not None:
        agg_exprs.append((F.count("*") - 1).alias(count_skipped_as))
    return df.groupBy(*keys).agg(*agg_exprs)


def get_latest_full_rows(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Like :func:`get_latest_rows`, for callers that use every column. Avoids shuffling ``order_col`` once per column."""
    value_struct = F.struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(value_struct, order_col).alias("latest"))
        .select(*keys, "latest.*")
    )


def deduplicate_by_key(
    df: DataFrame, key: str, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per integer ``key``, shuffling only the keys and the rows that may be duplicates.

    ``df`` is scanned three times. ``persist`` stores the bitmap of duplicate keys.
    """
    duplicate_keys_df = (
        df.groupBy(key).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    possible_duplicates_df, unique_df = sieve(
        df, persist(build_id_bitmap(duplicate_keys_df, key)), key
    )
    return unique_df.unionByName(possible_duplicates_df.dropDuplicates([key]))


def get_min_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with the lexicographic minimum of its ``order_cols``."""
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_cols)).alias("first"))
        .select(*keys, "first.*")
    )
