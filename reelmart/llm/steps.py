"""Shared utilities for operators that make multiple passes over a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import ScratchSpace

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of 64-bit cells in the prefilter bitmap, which bounds its broadcast size.
PREFILTER_CELLS = 1 << 20


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


class StepMaterializer(ScratchSpace):
    """Materializes intermediate tables to shared storage. Only the current step's shuffle files use executor disk."""

    def keep(self, df: DataFrame) -> DataFrame:
        with releasing_shuffles(df.sparkSession):
            return super().keep(df)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``on`` value is in ``keys_df``, plus some false positives, without shuffling them.

    This removes most of the input to the exact join that follows. As in a Bloom filter, the keys are hashed into a
    fixed-size bitmap, so the false positive rate climbs beyond a few tens of millions of keys.
    """
    cell_idx = F.pmod(F.shiftright(F.xxhash64(on), 6), F.lit(PREFILTER_CELLS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.xxhash64(on), F.lit(64)).cast("int"),
    )
    bitmap = keys_df.groupBy(cell_idx.alias("_cell")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (cell_idx == F.col("_cell")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def document_join_key(id_column: str, text_column: str) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id or a null id."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("variant")
    )


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[column].dataType.simpleString()
