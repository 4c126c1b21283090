"""Helpers for generating synthetic text, building test DataFrames and comparing results."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally. Extra input columns with these names must not affect the results.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "key",
    "score",
    "ids",
    "edges",
    "removal",
    "leader",
    "word",
    "host",
    "payload",
    "toxic",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "...",
    "a",
    "\0",
    "ÄÖ ß İ",
    "日本語のテキスト",
    "\U0001f600 x\r\ny",
    "12 34",
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(
    count: int, seed: object, alphabet: str = string.ascii_lowercase + "éü"
) -> list[str]:
    """Generate ``count`` random words. Words from different seeds rarely overlap."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    """Generate a text of ``count`` random words separated by spaces."""
    return " ".join(generate_words(count, seed))


def split_ascii_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split the text on non-alphanumeric ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame from the rows, adding any ``CONFLICTING_COLUMN_NAMES`` not in the schema."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_reference_sql(
    query_name: str, corpus_dir: object, *table_names: str
) -> Counter:
    """Run the named SQL query from the package in DuckDB and return its rows as a multiset."""
    with duckdb.connect() as connection:
        for table_name in table_names:
            path = f"{corpus_dir}/{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{path}')"
            )
        return to_multiset(
            connection.sql(
                files("reelmart.llm").joinpath(f"{query_name}.sql").read_text()
            ).fetchall()
        )
