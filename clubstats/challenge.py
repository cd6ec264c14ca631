"""Challenge configuration: date range, time zone, clubs and teams."""

import hashlib
import zoneinfo
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder entries in the tz database that are not real time zones.
_EXCLUDED_TIMEZONES = {"Factory", "localtime"}


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names that are valid for a challenge."""
    return frozenset(zoneinfo.available_timezones() - _EXCLUDED_TIMEZONES)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range. Each bound is a date, a date column, or ``None`` if unbounded."""

    first_day: date | Column | None = None
    last_day: date | Column | None = None
    whole_last_day: bool = False

    def holds_day_of(self, timestamp: Column | str) -> Column:
        """Check whether the date of ``timestamp`` is in the window, including the entire last day."""
        day = _to_column(timestamp).cast("date")
        return self._holds(day, day, "date")

    def holds_instant(self, timestamp: Column | str) -> Column:
        """Check whether ``timestamp`` is between 00:00 on the first day and 00:00 on the last day, inclusive.

        If ``whole_last_day`` is set, the entire last day is included.
        """
        if self.whole_last_day:
            return self.holds_day_of(timestamp)
        return self._holds(
            _to_column(timestamp), _to_column(timestamp), "timestamp_ntz"
        )

    def holds_week(self, week_start_col: str) -> Column:
        """Check whether the full seven-day week starting at ``week_start_col`` is in the window."""
        return self._holds(F.col(week_start_col), F.date_add(week_start_col, 6), "date")

    def _holds(self, start: Column, end: Column, bound_type: str) -> Column:
        condition = F.lit(True)
        if self.first_day is not None:
            condition &= start >= F.lit(self.first_day).cast(bound_type)
        if self.last_day is not None:
            condition &= end <= F.lit(self.last_day).cast(bound_type)
        return condition


UNBOUNDED_WINDOW = DateWindow()


@dataclass(frozen=True)
class Challenge:
    """Validated settings for a run.

    If ``clubs`` is ``None``, all captured clubs are included. ``teams`` maps team names to comma-separated
    lists like ``"7, 8"`` and overrides the teams table. Activity pages are included up to 00:00 on the last
    day, or through the end of that day if ``whole_last_day`` is set. ``activity_types`` filters manual
    leaderboards and selections; history tables always retain all types.
    """

    first_day: date
    last_day: date
    time_zone: str = "UTC"
    clubs: tuple[str, ...] | None = None
    load_activities: bool = True
    teams: Mapping[str, str] | None = None
    whole_last_day: bool = False
    activity_types: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.first_day, date) or not isinstance(self.last_day, date):
            raise ValueError("first_day and last_day must be dates")
        if self.first_day > self.last_day:
            raise ValueError(
                f"first_day {self.first_day} is after last_day {self.last_day}"
            )
        if self.time_zone not in zone_names():
            raise ValueError(f"{self.time_zone!r} is not an IANA time zone")
        if self.clubs is not None and (isinstance(self.clubs, str) or not self.clubs):
            raise ValueError(
                "clubs must be a non-empty sequence of ids, or None for all clubs"
            )
        if not isinstance(self.load_activities, bool):
            raise ValueError("load_activities must be True or False")

    @property
    def window(self) -> DateWindow:
        return DateWindow(self.first_day, self.last_day, self.whole_last_day)

    @property
    def digest(self) -> str:
        """A short hash of the settings that affect how captures are merged."""
        date_settings = (
            self.first_day,
            self.last_day,
            self.whole_last_day,
            self.time_zone,
        )
        settings = (
            date_settings,
            sorted(self.clubs or ()),
            None if self.teams is None else sorted(self.teams.items()),
        )
        return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]

    def types_or(self, default: Sequence[str] | None) -> Sequence[str] | None:
        """Return the configured activity types, or ``default`` if they are unset."""
        return default if self.activity_types is None else self.activity_types

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the challenge's clubs."""
        return (
            df if self.clubs is None else df.filter(F.col("club_id").isin(*self.clubs))
        )


SUMMER_2023 = Challenge(date(2023, 6, 5), date(2023, 7, 30), "CET")
