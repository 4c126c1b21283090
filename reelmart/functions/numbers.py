"""Exact decimal arithmetic for monetary amounts and rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null values."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round to two decimal places, half away from zero. Return null unless the denominator is positive.

    Spark's decimal division already rounds, and double rounding can be off by a cent, so the result is computed
    in hundredths with a single integer division.
    """
    dividend = as_column(numerator).cast("decimal(33,2)")
    divisor = as_column(denominator).cast("decimal(33,2)")
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    hundredths = F.when(
        divisor > 0,
        F.call_function("div", dividend * 200 + rounding_offset, divisor * 2),
    )
    return (hundredths * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`ratio`."""
    return ratio(as_column(part) * 100, total)


def parse_money(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a monetary amount, returning null for any other format."""
    text = as_column(text)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(MONEY_TYPE))
