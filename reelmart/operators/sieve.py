"""A Bloom-style bitmap filter that rules out rows by id without shuffling them.

The bitmap has at most ``WORDS`` words, so it can be broadcast regardless of the number of ids. Hash collisions cause
false positives, so candidate rows still need an exact join or aggregation. A saturated bitmap just filters nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1_000_000


def build_id_bitmap(df: DataFrame, id_col: str) -> DataFrame:
    """Build a bitmap of the integer column ``id_col``. Adjacent ids share a word, so consecutive runs are compact."""
    return df.groupBy(_word_index(id_col).alias("_word")).agg(
        F.bit_or(_bit_mask(id_col)).alias("_bits")
    )


def sieve(
    df: DataFrame, bitmap_df: DataFrame, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of the bitmap. Null is treated like any other id."""
    joined_df = df.join(
        F.broadcast(bitmap_df), _word_index(id_col) == F.col("_word"), "left"
    )
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit_mask(id_col)) != 0
    return joined_df.filter(is_candidate).select(*df.columns), joined_df.filter(
        ~is_candidate
    ).select(*df.columns)


def _word_index(id_col: str) -> Column:
    return F.pmod(F.xxhash64(F.shiftright(id_col, 6)), F.lit(WORDS))


def _bit_mask(id_col: str) -> Column:
    return F.expr(f"shiftleft(1L, CAST(coalesce(`{id_col}`, 0) & 63 AS INT))")
