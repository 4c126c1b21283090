"""The warehouse calendar: the valid date range for facts, and the date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import date_key, month_key

SUNDAY, SATURDAY = 1, 7
# Month partition for facts whose date is null or outside the calendar.
UNKNOWN_MONTH_KEY = 0


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range from ``first_day`` to ``last_day``; empty if ``first_day`` is later."""

    first_day: date = date(2005, 1, 1)
    last_day: date = date(2010, 12, 31)

    @property
    def day_after(self) -> date:
        """The exclusive end date, used as the reference date for age and recency."""
        return self.last_day + timedelta(days=1)

    @property
    def span(self) -> tuple[date, date]:
        """The ``(first_day, last_day)`` bounds."""
        return self.first_day, self.last_day

    @property
    def final_year(self) -> Calendar:
        """The part of the calendar in its last year, used as the holdout period for models."""
        return Calendar(
            max(self.first_day, date(self.last_day.year, 1, 1)), self.last_day
        )

    def covers(self, timestamp_col: str) -> str:
        """Return a SQL predicate that a timestamp is within the calendar, in a form that supports pushdown."""
        return f"{timestamp_col} >= TIMESTAMP_NTZ '{self.first_day}' AND {timestamp_col} < TIMESTAMP_NTZ '{self.day_after}'"

    def month_partition(self, timestamp_col: str) -> Column:
        """Return the YYYYMM partition key. Null and out-of-range timestamps share one to bound the partition count."""
        return F.when(
            F.expr(self.covers(timestamp_col)), month_key(timestamp_col)
        ).otherwise(UNKNOWN_MONTH_KEY)

    def each_day(self) -> Column:
        """Explode each row into one row per calendar day."""
        return F.explode(
            F.sequence(
                F.lit(self.first_day), F.lit(self.last_day), F.expr("INTERVAL 1 DAY")
            )
        )

    def each_month(self) -> Column:
        """Explode each row into one row per calendar month, represented by its first day."""
        first_month = self.first_day.replace(day=1)
        return F.explode(
            F.sequence(
                F.lit(first_month), F.lit(self.last_day), F.expr("INTERVAL 1 MONTH")
            )
        )

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build ``dim_date``. Sunday is day 1, weeks are ISO weeks, and the fiscal year is the calendar year."""
        num_days = max((self.day_after - self.first_day).days, 0)
        dates_df = spark.range(0, num_days, numPartitions=1).select(
            F.date_add(F.lit(self.first_day), F.col("id").cast("int")).alias(
                "full_date"
            )
        )
        full_date = F.col("full_date")
        is_weekend = F.dayofweek(full_date).isin(SUNDAY, SATURDAY)
        return dates_df.select(
            date_key(full_date).alias("date_key"),
            full_date,
            F.dayofweek(full_date).alias("day_of_week"),
            F.date_format(full_date, "EEEE").alias("day_name"),
            F.dayofmonth(full_date).alias("day_of_month"),
            F.dayofyear(full_date).alias("day_of_year"),
            F.weekofyear(full_date).alias("week_of_year"),
            F.month(full_date).alias("month_number"),
            F.date_format(full_date, "MMMM").alias("month_name"),
            F.quarter(full_date).alias("quarter"),
            F.year(full_date).alias("year"),
            is_weekend.alias("is_weekend"),
            (~is_weekend).alias("is_weekday"),
            F.year(full_date).alias("fiscal_year"),
        )
