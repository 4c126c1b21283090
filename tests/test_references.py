"""Tests for detecting foreign key values that are missing from their parent tables."""

from __future__ import annotations

from reelmart.operators.constraints import count_referenced_values
from tests.support import find_executed_plan_nodes


def test_foreign_keys_are_checked_in_a_single_shuffle(spark, no_broadcast):
    child_df = spark.createDataFrame(
        [(5, 1, 1), (4, 1, None), (6, 2, 1)], "id int, a bigint, b bigint"
    )
    parent_dfs = {
        "a": spark.createDataFrame([(1,), (1,), (7,)], "a bigint"),
        "b": spark.createDataFrame([(2,), (None,)], "b bigint"),
    }
    counts_df = count_referenced_values(child_df, parent_dfs, first_of="id")
    expected = [
        ("a", 1, 2, 4, True),
        ("a", 2, 1, 6, False),
        ("b", 1, 2, 5, False),
        ("b", None, 1, 4, False),
    ]
    assert sorted(map(tuple, counts_df.collect()), key=str) == expected
    assert (
        len(find_executed_plan_nodes(counts_df, "Exchange")),
        len(find_executed_plan_nodes(counts_df, "Sort")),
    ) == (1, 0)
