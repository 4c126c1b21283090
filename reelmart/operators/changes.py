"""Change detection between an incoming batch and the stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import prune_to_batch_keys

CHANGE_TYPE_COLUMN = "change_type"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def filter_new_rows(batch_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose ``key`` is not in ``stored_df``."""
    return batch_df.join(
        prune_to_batch_keys(stored_df.select(key), batch_df, key), key, "left_anti"
    )


def drop_stale_rows(
    batch_df: DataFrame, stored_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Drop the batch rows whose ``key`` is already stored with a greater ``order_col`` value."""
    existing_df = prune_to_batch_keys(
        stored_df.select(key, F.col(order_col).alias("_stored")), batch_df, key
    )
    is_up_to_date = F.col("_stored").isNull() | (F.col(order_col) >= F.col("_stored"))
    return batch_df.join(existing_df, key, "left").filter(is_up_to_date).drop("_stored")


def detect_changes(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows that are new or differ from the stored row, with their ``change_type``.

    Both inputs must have one row per key. Values are compared exactly, using null-safe equality.
    """
    row_struct = F.struct(*batch_df.columns)
    existing_df = prune_to_batch_keys(stored_df, batch_df, keys[0]).select(
        *keys, row_struct.alias("_stored")
    )
    change_type = F.when(F.col("_stored").isNull(), INSERTED).otherwise(UPDATED)
    return (
        batch_df.join(existing_df, list(keys), "left")
        .filter(~row_struct.eqNullSafe(F.col("_stored")))
        .select(*batch_df.columns, change_type.alias(CHANGE_TYPE_COLUMN))
    )
