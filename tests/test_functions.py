"""Tests for column expressions and the calendar dimension."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.functions import dates, numbers, text
from reelmart.plans.calendar import Calendar
from reelmart.plans.facts import return_measures
from reelmart.plans.settings import Settings


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def at(timestamp):
    return (
        dates.timestamp_literal(datetime.fromisoformat(timestamp))
        if timestamp
        else F.lit(None).cast("timestamp_ntz")
    )


@pytest.mark.parametrize(
    ("returned", "day_rule", "expected"),
    [
        ("2005-05-25 01:00", "elapsed", (20050525, 0, False, 0)),
        ("2005-05-28 01:00", "elapsed", (20050528, 3, False, 0)),
        ("2005-05-28 01:00", "calendar", (20050528, 4, True, 1)),
        ("2005-05-28 22:59:59.999999", "elapsed", (20050528, 3, False, 0)),
        ("2005-05-28 23:00", "elapsed", (20050528, 4, True, 1)),
        ("2005-05-24 22:00", "elapsed", (20050524, -1, False, 0)),
        (None, "elapsed", (None, None, None, None)),
    ],
)
def test_return_measures(spark, returned, day_rule, expected):
    rental_df = spark.range(1).select(
        at("2005-05-24 23:00").alias("rental_date_actual"),
        at(returned).alias("return_date_actual"),
        F.lit(3).alias("expected_duration_days"),
    )
    assert (
        tuple(rental_df.select(*return_measures(day_rule).values()).first()) == expected
    )


def test_durations_ignore_daylight_saving(spark):
    start = at("2007-03-10 02:30")
    end = at("2007-03-11 02:30")
    assert evaluate(
        spark, dates.elapsed_days(start, end), dates.elapsed_minutes(start, end)
    ) == (1, 1440)


def test_ratio_rounds_once_and_half_away_from_zero(spark):
    pairs = [
        (1, 8),
        (-1, 8),
        (2, 3),
        (-2, 3),
        (0, 5),
        (49_999_999_999, 10**13),
        (10**17 + 5, 1000),
    ]
    expected = [
        (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for numerator, denominator in pairs
    ]
    assert (
        list(
            evaluate(
                spark,
                *(
                    numbers.ratio(F.lit(numerator), F.lit(denominator))
                    for numerator, denominator in pairs
                ),
            )
        )
        == expected
    )


def test_ratio_is_null_unless_denominator_is_positive(spark):
    assert (
        evaluate(
            spark,
            *(
                numbers.ratio(F.lit(1), F.lit(denominator))
                for denominator in (0, -4, None)
            ),
        )
        == (None,) * 3
    )


def test_parse_money_accepts_only_plain_decimals(spark):
    valid = {
        "2.99": Decimal("2.99"),
        "-3": Decimal("-3"),
        "+.5": Decimal("0.5"),
        "0.00": Decimal(0),
    }
    invalid = ["abc", "", "(1.50)", "1e3", "1,000", " 1", "1\n", "NaN", "9" * 17]
    parsed = evaluate(
        spark, *(numbers.parse_money(F.lit(amount)) for amount in [*valid, *invalid])
    )
    assert parsed == (*valid.values(), *[None] * len(invalid))


def test_text_helpers(spark):
    assert evaluate(
        spark,
        text.blank_to_null(F.lit("")),
        text.blank_to_null(F.lit(" ")),
        text.full_name(F.lit("Ann "), F.lit("Lee")),
        text.full_name(F.lit("Ann"), F.lit(None)),
        text.title_case(text.title_case(F.lit(" éLK-dun vor"))),
        text.month_label(F.lit(2005), F.lit(5)),
    ) == (None, " ", "Ann  Lee", None, "Élk-dun Vor", "2005-05")


def test_calendar_has_inclusive_bounds_and_iso_weeks(spark):
    days = sorted(Calendar().dimension(spark).collect())
    assert (len(days), days[-1].date_key) == (2191, 20101231)
    assert days[0] == (
        20050101,
        date(2005, 1, 1),
        7,
        "Saturday",
        1,
        1,
        53,
        1,
        "January",
        1,
        2005,
        True,
        False,
        2005,
    )


def test_calendar_is_empty_when_end_precedes_start(spark):
    assert Calendar(date(2006, 1, 2), date(2005, 1, 1)).dimension(spark).isEmpty()


def test_settings_round_trip_and_reject_unknown_day_rule():
    settings = Settings(Calendar(date(2020, 2, 3), date(2021, 4, 5)), "calendar")
    assert Settings.from_properties(settings.to_properties()) == settings
    with pytest.raises(ValueError, match="day_rule"):
        Settings(day_rule="business")
