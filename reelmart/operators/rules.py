"""Declarative row-level validation rules: a violation either rejects the row or flags and repairs it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_RULE_COLUMN = "reject_rule"


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that valid rows must satisfy; both false and null count as violations.

    Without a ``flag``, a violating row is rejected. With one, the row is kept, the flag column is set, and
    the columns in ``repairs`` are replaced by the given SQL expressions.
    """

    rule_id: str
    holds: str
    flag: str | None = None
    repairs: Mapping[str, str] = field(default_factory=dict)

    @property
    def broken(self) -> Column:
        """Whether a row violates the rule; never null."""
        return F.expr(f"({self.holds}) IS NOT TRUE")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply flags and repairs without dropping rows, evaluating every rule against the original values.

    If any rules are rejection rules, adds ``reject_rule`` with the id of the first one violated, or null.
    """
    column_updates: dict[str, Column] = {}
    for rule in rules:
        if rule.flag is not None:
            column_updates[rule.flag] = rule.broken
        for column, repair_expr in rule.repairs.items():
            column_updates[column] = F.when(rule.broken, F.expr(repair_expr)).otherwise(
                column_updates.get(column, F.col(column))
            )
    reject_reasons = [
        F.when(rule.broken, rule.rule_id) for rule in rules if rule.flag is None
    ]
    if reject_reasons:
        column_updates[REJECT_RULE_COLUMN] = F.coalesce(*reject_reasons)
    return df.withColumns(column_updates)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows from :func:`apply_rules` that were not rejected."""
    return validated_df.filter(F.col(REJECT_RULE_COLUMN).isNull()).drop(
        REJECT_RULE_COLUMN
    )


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows from :func:`apply_rules` that were rejected."""
    return validated_df.filter(F.col(REJECT_RULE_COLUMN).isNotNull())


def passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that satisfy every rule, using a plain filter that Spark can push down to joins and scans."""
    return df.filter(" AND ".join(f"({rule.holds})" for rule in rules))


def score_rules(
    df: DataFrame, rules: Sequence[Rule], *extra_scores: Column
) -> DataFrame:
    """Return ``rule_id``, ``checked_rows`` and ``failed_rows`` for each rule, evaluated independently in one pass.

    ``extra_scores``, built with :func:`rule_score`, are computed in the same pass.
    """
    scores = [
        rule_score(rule.rule_id, F.count("*"), F.count_if(rule.broken))
        for rule in rules
    ]
    return df.agg(F.array(*scores, *extra_scores).alias("scores")).select(
        F.inline("scores")
    )


def rule_score(rule_id: str, checked_count: Column, failed_count: Column) -> Column:
    """Build the struct for one scorecard row from two aggregate expressions."""
    return F.struct(
        F.lit(rule_id).alias("rule_id"),
        checked_count.alias("checked_rows"),
        failed_count.alias("failed_rows"),
    )
