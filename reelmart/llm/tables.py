"""Read the tables in a corpus directory. Each is a Parquet file or directory named ``<table>.parquet``.

================  ==========================================================
``documents``     doc_id, text, lang, source, n_chars
``labels``        doc_id, toxic (0 or 1), for a subset of the documents
``benchmark``     item_id, text: evaluation items that must not be trained on
``pages``         page_id, url, html: raw web pages
================  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``corpus_dir``."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
