"""Tests for row numbering, deduplication, rollups, validation rules, constraints and interval overlap."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.operators import constraints
from reelmart.operators.changes import detect_changes
from reelmart.operators.dedup import get_latest_rows
from reelmart.operators.intervals import peak_overlap
from reelmart.operators.numbering import exact_cut_points, with_row_numbers
from reelmart.operators.rules import (
    Rule,
    filter_accepted,
    apply_rules,
    passing,
    filter_rejected,
    score_rules,
)
from reelmart.operators.summaries import rollup_with_subtotals
from tests.support import get_physical_plan, values


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(
    spark, any_size, partitions
):
    # Adjacent ids above 2 ** 53 can be equal as doubles, so this also checks that range bucketing preserves id order.
    ids = [-(2**63), -5, *range(0, 3000, 7), *range(2**62, 2**62 + 50), 2**63 - 1]
    df = spark.createDataFrame(
        [(row_id,) for row_id in random.Random(0).sample(ids, len(ids))], "id bigint"
    )
    numbered_df = with_row_numbers(df.repartition(partitions), "id", "key", after=10)
    assert values(numbered_df) == list(zip(ids, range(11, 11 + len(ids)), strict=True))


def test_large_tables_are_numbered_across_multiple_partitions(spark, no_broadcast):
    numbered_df = with_row_numbers(spark.range(10_000), "id", "key")
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert (
        len(numbered_df.groupBy(F.spark_partition_id()).agg(F.max("key")).collect()) > 1
    )


def test_cut_points_are_exact_with_ties(spark, any_size):
    numbers = [0] * 11 + [1, 2, 2, 3, 4, 5, 5, 6, 7, 8, 9, 9]
    cut_points = exact_cut_points(
        spark.createDataFrame([(n,) for n in numbers], "n int"), F.col("n"), 5
    )
    for number in numbers:
        assert sum(number > cut for cut in cut_points) == 5 * sum(
            other < number for other in numbers
        ) // len(numbers)


def test_get_latest_rows_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, "old", 1), (1, None, 2), (1, None, 2), (2, "only", 1)],
        "id int, v string, t int",
    )
    assert values(get_latest_rows(df, ["id"], "t", count_skipped_as="skipped")) == [
        (1, None, 2, 2),
        (2, "only", 1, 0),
    ]


def test_change_detection_is_null_safe(spark):
    schema = "id int, a string, b string"
    stored_df = spark.createDataFrame(
        [(1, "x", None), (2, "x", None), (3, None, None)], schema
    )
    batch_df = spark.createDataFrame(
        [(1, "x", None), (2, None, "x"), (3, None, None), (4, None, None)], schema
    )
    assert values(detect_changes(batch_df, stored_df, ["id"]), "id", "change_type") == [
        (2, "updated"),
        (4, "inserted"),
    ]


def test_rollup_distinguishes_null_group_from_subtotal(spark):
    df = spark.createDataFrame([("A", "x"), ("A", None)], "country string, city string")
    assert values(
        rollup_with_subtotals(
            df, {"country": "country", "city": "city"}, F.count("*").alias("n")
        )
    ) == [
        ("city", "A", "x", 1),
        ("city", "A", None, 1),
        ("country", "A", None, 2),
        ("total", None, None, 2),
    ]


def test_rules_reject_flag_and_repair(spark):
    df = spark.createDataFrame(
        [(1, 4), (2, None), (3, 3), (4, 200), (5, -1)], "id int, n int"
    )
    reject_rules = [Rule("positive", "n > 0"), Rule("even", "n % 2 = 0")]
    rules = [
        Rule("small", "(n > 99) IS NOT TRUE", flag="capped", repairs={"n": "99"}),
        *reject_rules,
    ]
    validated_df = apply_rules(df, rules)
    assert values(filter_accepted(validated_df)) == [(1, 4, False), (4, 99, True)]
    assert values(filter_rejected(validated_df), "id", "reject_rule") == [
        (2, "positive"),
        (3, "even"),
        (5, "positive"),
    ]
    assert values(passing(df, reject_rules), "id") == [1, 4]
    assert values(score_rules(df, rules)) == [
        ("even", 5, 3),
        ("positive", 5, 2),
        ("small", 5, 1),
    ]


def test_null_violates_only_not_null_constraint(spark):
    tables = {
        "child": spark.createDataFrame(
            [
                (1, "𝒜𝒜", date(2005, 1, 1)),
                (-9, "abc", date(2006, 1, 1)),
                (-9, "", None),
                (None,) * 3,
                (None,) * 3,
            ],
            "id int, name string, day date",
        ),
        "parent": spark.range(2),
    }
    child_constraints = [
        constraints.Unique("child", ["id"]),
        constraints.ForeignKey("child", "id", "parent", "id"),
        constraints.not_null("child", "day"),
        constraints.max_width("child", "name", 2),
        constraints.max_magnitude("child", "id", Decimal(8)),
        constraints.within_days("child", "day", date(2005, 1, 1), date(2005, 12, 31)),
    ]
    violations = dict(
        values(
            constraints.audit_constraints(tables.__getitem__, child_constraints),
            "rule",
            "violations",
        )
    )
    assert violations == {
        "unique": 1,
        "foreign_key": 2,
        "not_null": 3,
        "width": 1,
        "range": 2,
        "calendar": 1,
    }


def test_peak_overlap_matches_brute_force_count(spark):
    rng = random.Random(3)
    intervals = [(9, datetime(2005, 1, 1), datetime(2005, 1, 1))]
    for _ in range(300):
        start = datetime(2005, 1, 1) + timedelta(hours=6 * rng.randrange(80))
        end = (
            None
            if rng.random() < 0.03
            else start + timedelta(hours=6 * rng.randrange(12))
        )
        intervals.append((rng.choice([0, 0, 1, 2]), start, end))
    expected = {}
    for key, timestamp, _ in intervals:
        overlap = sum(
            other_key == key and start <= timestamp < (end or datetime.max)
            for other_key, start, end in intervals
        )
        expected[key] = max(expected.get(key, 0), overlap)
    df = spark.createDataFrame(
        intervals, "key int, start timestamp_ntz, end timestamp_ntz"
    )
    assert (
        dict(values(peak_overlap(df, ["key"], F.col("start"), F.col("end"), "peak")))
        == expected
    )
