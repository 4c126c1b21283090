"""Settings that must be consistent across all loads of a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from reelmart.functions.dates import calendar_days, elapsed_days
from reelmart.plans.calendar import Calendar

DAY_COUNT_RULES = {"elapsed": elapsed_days, "calendar": calendar_days}


@dataclass(frozen=True)
class Settings:
    """Settings that control how facts are loaded.

    ``day_rule`` counts rental days as 24-hour periods (``elapsed``) or as date boundaries crossed (``calendar``).
    With ``historic_customers``, even a full refresh keeps every customer version, and a fact references the version
    effective on its event date (falling back to the earliest) instead of the version current at load time.
    With ``cleanse``, every load enforces the ten data quality rules.
    """

    calendar: Calendar = Calendar()
    day_rule: str = "elapsed"
    historic_customers: bool = False
    cleanse: bool = False

    def __post_init__(self) -> None:
        if self.day_rule not in DAY_COUNT_RULES:
            raise ValueError(
                f"day_rule must be one of {', '.join(DAY_COUNT_RULES)}, not {self.day_rule!r}"
            )

    def can_continue(self, previous: Settings) -> bool:
        """Return whether facts loaded under ``previous`` stay valid: settings must match, but the calendar may grow."""
        new_calendar = self.calendar
        old_calendar = previous.calendar
        covers_old_range = (
            new_calendar.first_day <= old_calendar.first_day
            and old_calendar.last_day <= new_calendar.last_day
        )
        return covers_old_range and replace(self, calendar=old_calendar) == previous

    def to_properties(self) -> dict[str, str]:
        """Serialize the settings to the properties published with the tables."""
        return {
            "first_day": self.calendar.first_day.isoformat(),
            "last_day": self.calendar.last_day.isoformat(),
            "day_rule": self.day_rule,
            "historic_customers": str(self.historic_customers),
            "cleanse": str(self.cleanse),
        }

    @classmethod
    def from_properties(cls, properties: Mapping[str, str]) -> Settings:
        """Parse settings from stored warehouse properties, using defaults for any that are missing."""
        merged = {**cls().to_properties(), **properties}
        calendar = Calendar(
            date.fromisoformat(merged["first_day"]),
            date.fromisoformat(merged["last_day"]),
        )
        flags = {
            name: merged[name] == str(True)
            for name in ("historic_customers", "cleanse")
        }
        return cls(calendar, merged["day_rule"], **flags)
