"""SCD Type 2 history, with versions valid from ``eff_start_date`` (inclusive) to ``eff_end_date`` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import day_of
from reelmart.operators.dedup import get_latest_rows
from reelmart.operators.joins import salt_buckets_by_key


@dataclass(frozen=True)
class Scd2Spec:
    """Rules for building the versions of a dimension whose natural key column is ``member``.

    A change to a ``tracked`` (Type 2) column starts a new version. ``overwritten`` (Type 1) columns hold their
    latest value in every version.
    """

    member: str
    tracked: Sequence[str]
    overwritten: Sequence[str] = ()
    changed_at: str = "last_update"
    created_at: str = "create_date"

    def daily_states(self, df: DataFrame) -> DataFrame:
        """Return the latest row per member and day. Reapply it to earlier output plus new rows to merge them."""
        dated_df = df.withColumn("_day", day_of(self.changed_at))
        return get_latest_rows(dated_df, [self.member, "_day"], self.changed_at).drop(
            "_day"
        )

    def versions(self, daily_states_df: DataFrame) -> DataFrame:
        """Build versions from daily states, backdating each member's first version to its creation date.

        Each window partition holds at most one row per day, however often the member changed.
        """
        member_window = Window.partitionBy(self.member).orderBy(self.changed_at)
        unbounded_window = member_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        state = F.struct(*self.tracked)
        change_date = day_of(self.changed_at)
        previous_state = F.lag(state).over(member_window)
        start_date = F.when(
            previous_state.isNull(), F.least(change_date, day_of(self.created_at))
        ).when(previous_state != state, change_date)
        version_starts_df = daily_states_df.select(
            self.member,
            self.changed_at,
            *self.tracked,
            *(
                F.last(column).over(unbounded_window).alias(column)
                for column in self.overwritten
            ),
            start_date.alias("eff_start_date"),
        ).filter(F.col("eff_start_date").isNotNull())
        return (
            version_starts_df.withColumn(
                "eff_end_date", F.lead("eff_start_date").over(member_window)
            )
            .withColumn("is_current", F.col("eff_end_date").isNull())
            .drop(self.changed_at)
        )

    def inherit_keys(
        self, versions_df: DataFrame, stored_df: DataFrame, surrogate_key: str
    ) -> DataFrame:
        """Give each revised version the ``surrogate_key`` of the stored version with the same start date, or null.

        A stored version that no longer exists, such as a change reverted on the same day, is kept with an empty
        date range. As-of joins never match it, but facts that reference its key still resolve, and the key is not reused.
        """
        join_keys = [self.member, "eff_start_date"]
        retired_df = stored_df.join(versions_df, join_keys, "left_anti").withColumns(
            {"eff_end_date": F.col("eff_start_date"), "is_current": F.lit(False)}
        )
        revised_df = versions_df.join(
            stored_df.select(*join_keys, surrogate_key), join_keys, "left"
        )
        return revised_df.unionByName(retired_df.select(*revised_df.columns))


def filter_effective_versions(versions_df: DataFrame) -> DataFrame:
    """Return the versions that are valid for at least one day."""
    return versions_df.filter(
        ~F.col("eff_end_date").eqNullSafe(F.col("eff_start_date"))
    )


def backdate_first_versions(
    versions_df: DataFrame, natural_key: str, start_date: date
) -> DataFrame:
    """Return the effective versions, with each member's first version starting no later than ``start_date``."""
    is_first = (
        F.row_number().over(Window.partitionBy(natural_key).orderBy("eff_start_date"))
        == 1
    )
    return filter_effective_versions(versions_df).withColumn(
        "eff_start_date", F.least("eff_start_date", F.when(is_first, F.lit(start_date)))
    )


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    natural_key: str,
    event_time: Column | str,
    date_range: tuple[date, date],
    profile_df: DataFrame,
) -> DataFrame:
    """Left join each row to the version of its member that was valid on the date of ``event_time``.

    For hot keys in ``profile_df``, the date becomes part of the join key. This spreads their rows across tasks
    and avoids comparing each row with the member's whole history. Dates outside ``date_range`` are clamped to
    its bounds in the join key, so the choice of ``date_range`` never changes the result.
    """
    salt_buckets = salt_buckets_by_key(profile_df, [natural_key])
    is_hot_key = F.lit(False) if salt_buckets is None else salt_buckets > 1
    first_day, last_day = map(F.lit, date_range)

    def to_date_bucket(day: Column) -> Column:
        # least() ignores nulls, so an open-ended version extends to the last day.
        return F.when(
            is_hot_key,
            F.greatest(F.datediff(F.least(day, last_day), first_day), F.lit(0)),
        ).otherwise(0)

    event_date = day_of(event_time)
    start_date = F.col("eff_start_date")
    end_date = F.col("eff_end_date")
    bucketed_df = versions_df.withColumn(
        "_slot",
        F.explode(F.sequence(to_date_bucket(start_date), to_date_bucket(end_date))),
    )
    keys_match = (F.col(natural_key) == F.col("_member")) & (
        to_date_bucket(event_date) == F.col("_slot")
    )
    is_effective = (start_date <= event_date) & (
        end_date.isNull() | (event_date < end_date)
    )
    return df.join(
        bucketed_df.withColumnRenamed(natural_key, "_member"),
        keys_match & is_effective,
        "left",
    ).drop("_member", "_slot")
