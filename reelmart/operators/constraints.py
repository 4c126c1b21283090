"""Declarative table constraints, audited in bulk because Parquet does not enforce them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import null_to_zero
from reelmart.operators.summaries import union_with_label, union_all


@dataclass(frozen=True)
class Check:
    """A row-level constraint. ``offends`` is a SQL predicate that is true for each violating row."""

    table: str
    column: str
    rule: str
    offends: str


@dataclass(frozen=True)
class Unique:
    """A unique constraint on ``columns``. Each extra copy is a violation; rows with a null in any of them are ignored."""

    table: str
    columns: Sequence[str]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint, violated by each non-null ``column`` value that is missing from ``parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str


Constraint = Check | Unique | ForeignKey


def not_null(table: str, column: str) -> Check:
    """Require a non-null value. This is the only constraint that a null violates."""
    return Check(table, column, "not_null", f"`{column}` IS NULL")


def max_width(table: str, column: str, limit: int) -> Check:
    """Require a string of at most ``limit`` code points, including spaces."""
    return Check(table, column, "width", f"char_length(`{column}`) > {limit}")


def max_magnitude(table: str, column: str, limit: Decimal) -> Check:
    """Require a number between ``-limit`` and ``limit``, inclusive."""
    return Check(table, column, "range", f"abs(`{column}`) > {limit}")


def within_days(table: str, column: str, first_day: date, last_day: date) -> Check:
    """Require a date or timestamp that falls between ``first_day`` and ``last_day``, inclusive."""
    out_of_range = (
        f"CAST(`{column}` AS DATE) NOT BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    )
    return Check(table, column, "calendar", out_of_range)


def count_referenced_values(
    df: DataFrame, parents: Mapping[str, DataFrame], first_of: str | None = None
) -> DataFrame:
    """Count ``rows`` per foreign key ``column_name`` and ``value``, flagging values in the parent as ``known``.

    ``parents`` maps each foreign key column to a single-column DataFrame of parent keys; null is never known.
    If ``first_of`` is given, ``first`` is the minimum of that column among the counted rows. All columns are
    counted in one pass and pre-aggregated before the shuffle, so hot keys do not cause skew. The parent keys are
    unioned into the same aggregation, so a task holds each value once, whereas a join would hold and sort both sides.
    """
    extra_cols = [first_of] if first_of else []
    references_df = df.unpivot(
        extra_cols, list(parents), "column_name", "value"
    ).withColumn("_exists", F.lit(False))
    parent_keys_df = union_with_label(
        "column_name",
        {column: parent_df.toDF("value") for column, parent_df in parents.items()},
    )
    return (
        union_all(
            [
                references_df,
                parent_keys_df.filter(F.col("value").isNotNull()).withColumn(
                    "_exists", F.lit(True)
                ),
            ]
        )
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("_exists")).alias("rows"),
            *(F.min(column).alias("first") for column in extra_cols),
            F.max("_exists").alias("known"),
        )
        .filter(F.col("rows") > 0)
    )


def count_orphan_rows(column: str) -> Column:
    """Aggregate :func:`count_referenced_values` output into the orphan count for ``column``, or null if there are no rows."""
    return F.sum(
        F.when(
            F.col("column_name") == column,
            F.when(F.col("known"), 0).otherwise(F.col("rows")),
        )
    )


def audit_constraints(
    read_table: Callable[[str], DataFrame], constraints: Iterable[Constraint]
) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``rule`` and ``violations`` for each constraint.

    ``read_table`` loads a table by name. All of a table's checks share one scan, and so do its foreign keys,
    which therefore need a common data type.
    """
    by_table: dict[str, list[Constraint]] = defaultdict(list)
    for constraint in constraints:
        by_table[constraint.table].append(constraint)
    results = {
        table: union_all(_audit_table(read_table(table), table_constraints, read_table))
        for table, table_constraints in by_table.items()
    }
    return union_with_label("table_name", results)


def _audit_table(
    df: DataFrame, constraints: list[Constraint], read_table: Callable[[str], DataFrame]
) -> Iterator[DataFrame]:
    if checks := [c for c in constraints if isinstance(c, Check)]:
        yield _aggregate_violations(
            df,
            [
                (check.column, check.rule, F.count_if(F.expr(check.offends)))
                for check in checks
            ],
        )
    if foreign_keys := [c for c in constraints if isinstance(c, ForeignKey)]:
        references_df = count_referenced_values(
            df,
            {
                fk.column: read_table(fk.parent).select(fk.parent_column)
                for fk in foreign_keys
            },
        )
        non_null_df = references_df.filter(F.col("value").isNotNull())
        yield _aggregate_violations(
            non_null_df,
            [
                (fk.column, "foreign_key", count_orphan_rows(fk.column))
                for fk in foreign_keys
            ],
        )
    for columns in (list(c.columns) for c in constraints if isinstance(c, Unique)):
        key_counts_df = (
            df.dropna(subset=columns)
            .groupBy(columns)
            .agg(F.count("*").alias("_copies"))
        )
        yield _aggregate_violations(
            key_counts_df, [(", ".join(columns), "unique", F.sum(F.col("_copies") - 1))]
        )


def _aggregate_violations(
    df: DataFrame, violation_counts: Iterable[tuple[str, str, Column]]
) -> DataFrame:
    """Return one row of violation counts per ``(column, rule, aggregate expression)`` tuple."""
    result_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            null_to_zero(count).alias("violations"),
        )
        for column, rule, count in violation_counts
    ]
    return df.agg(F.array(*result_structs).alias("findings")).select(
        F.inline("findings")
    )
