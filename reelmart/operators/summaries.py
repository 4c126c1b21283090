"""Shared reporting helpers: unions, rollups, top-N lists and drill-across joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName
from reelmart.functions.numbers import null_to_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table in a single query plan."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def combine_totals(*total_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned_df = union_all(total_dfs)
    return unioned_df.agg(
        *(F.max(column).alias(column) for column in unioned_df.columns)
    )


def drill_across(
    dimension_df: DataFrame, join_key: str | list[str], *summary_dfs: DataFrame
) -> DataFrame:
    """Left join several fact summaries, each pre-aggregated by ``join_key``, to a dimension.

    Pre-aggregating prevents join fan-out between the facts. Dimension members without facts get zeros.
    """
    joined_df = reduce(
        lambda acc, summary_df: acc.join(summary_df, join_key, "left"),
        summary_dfs,
        dimension_df,
    )
    measures = [
        column
        for summary_df in summary_dfs
        for column in summary_df.columns
        if column not in dimension_df.columns
    ]
    return joined_df.withColumns(
        {measure: null_to_zero(measure) for measure in measures}
    )


def rollup_with_subtotals(
    df: DataFrame, levels: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate at every level of a hierarchy plus a grand total, labeling each row with its ``level``.

    ``levels`` maps each level name to its column, ordered from coarsest to finest.
    """
    level_names = F.lit([*reversed(levels), "total"])
    rollup_df = df.rollup(*levels.values()).agg(
        *measures, level_names[F.bit_count(F.grouping_id())].alias("level")
    )
    return rollup_df.select("level", *rollup_df.columns[:-1])


def top_n(df: DataFrame, count: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``. Each task keeps only its own top rows, avoiding a full sort."""
    return df.orderBy(*order_by).limit(count)
