"""Streaming job that maintains the SCD Type 2 customer dimension from change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.loads.history import CUSTOMER_LAYOUT, rebuild_customer_versions
from reelmart.plans.dimensions import CUSTOMER_HISTORY
from reelmart.sources.tables import TableSet
from reelmart.streaming.runner import merge_stream, read_source_stream

HISTORY_TABLE = "customer_history"


def merge_customer_changes(tables: TableSet, batch: DataFrame) -> None:
    """Rebuild and replace the full version history of each customer in ``batch``."""
    versions_df = rebuild_customer_versions(tables, batch).drop(
        *CUSTOMER_HISTORY.overwritten
    )
    tables.upsert(
        HISTORY_TABLE, tables.stage(versions_df), ["customer_id"], CUSTOMER_LAYOUT
    )


def stream_customer_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain customer history from changes in any order. Late-arriving changes can split, shift or remove versions."""
    customer_stream = read_source_stream(spark, source, "customer", files_per_batch)
    return merge_stream(customer_stream, merge_customer_changes, target, HISTORY_TABLE)
