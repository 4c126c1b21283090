"""Test helpers for comparing results and injecting job failures."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.landing import SOURCE_COLUMNS, landed_name
from reelmart.sources.tables import TableSet
from reelmart.specifications import SHARED_DEFINITIONS_PATH, get_specification_sql


def create_source_database(landing: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB database with a view for each landing table."""
    connection = duckdb.connect()
    for name in map(landed_name, SOURCE_COLUMNS):
        path = Path(landing) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_landing(landing: str, query: str) -> list[tuple]:
    """Run a SELECT against the shared SQL definitions and return its rows."""
    return (
        create_source_database(landing)
        .sql(SHARED_DEFINITIONS_PATH.read_text() + query)
        .fetchall()
    )


def assert_matches_specification(
    job: Callable, result_df: DataFrame, landing: str
) -> None:
    """Assert that column names, types and rows match the job's SQL, including row order if it specifies one."""
    connection = create_source_database(landing)
    statement = get_specification_sql(job)
    expected = connection.sql(statement)
    actual = connection.from_arrow(result_df.toArrow())
    assert actual.columns == expected.columns
    assert list(map(str, actual.types)) == list(map(str, expected.types))
    collection_type = (
        list if re.search(r"^ORDER BY", statement, re.MULTILINE) else Counter
    )
    assert collection_type(map(repr, actual.fetchall())) == collection_type(
        map(repr, expected.fetchall())
    ), landing


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars if one column is given."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def read_published_tables(spark: SparkSession, root: str) -> dict[str, list]:
    """Return the rows of every table published at ``root``, keyed by table name."""
    tables = TableSet.open(spark, root)
    return {name: values(tables[name]) for name in tables.names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_executed_plan_nodes(df: DataFrame, node_name: str) -> list[JavaObject]:
    """Return the executed plan nodes named ``node_name``, with their metrics. Collect ``df`` first."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        children = node.children()
        stack += (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
        if node.nodeName() == node_name:
            matches.append(node)
    return matches


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at_publish(number: int = 1, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after publish call ``number`` (1-based) and expect the block to raise it."""
    original_publish, calls = TableSet.publish, []

    def failing_publish(tables: TableSet) -> None:
        calls.append(tables)
        if len(calls) < number or just_after:
            original_publish(tables)
        if len(calls) == number:
            raise InterruptedError("stopped by the test")

    with patch.object(TableSet, "publish", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
