"""Tests for the database, text extract and catalog table connectors.

The database is Derby embedded in the test JVM, so no server is required. All credentials are fake.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from reelmart.reports.standard import table_sizes
from reelmart.sources.text import read_payment_text
from tests.support import configured, values


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def read_lines(spark, tmp_path, *lines):
    (tmp_path / "payments.txt").write_text("\n".join(lines))
    return values(read_payment_text(spark, str(tmp_path), delimiter=";"))


def test_text_amounts_are_parsed_leniently(spark, tmp_path):
    timestamp = datetime(2007, 3, 11, 2, 30)
    lines = [
        f"1;{timestamp};7;0.00",
        f"2;{timestamp};;abc",
        f"3;{timestamp};;",
        f"4;{timestamp};7;-2.5",
    ]
    assert read_lines(spark, tmp_path, *lines) == [
        (1, timestamp, 20070311, 7, 0, False),
        (2, timestamp, 20070311, None, 0, True),
        (3, timestamp, 20070311, None, 0, True),
        (4, timestamp, 20070311, 7, Decimal("-2.5"), False),
    ]


# These lines are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "line",
    ["1;2007-02-30 10:00:00;7;1", "1;2007;7;1", "1;;7;1", "1;2007-02-01 10:00:00;x;1"],
)
def test_malformed_timestamp_or_id_raises(spark, tmp_path, line):
    with configured(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="Unreadable"
    ):
        read_lines(spark, tmp_path, line)
