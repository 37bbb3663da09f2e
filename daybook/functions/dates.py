"""Date utilities that are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.errors import ConfigError

_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def resolve_day(value: date | str | None, today: date | None = None) -> date:
    """Resolve a configured date or year-month-day string to a date. None defaults to today."""
    if value is None:
        return today or date.today()
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    try:
        if value.isascii() and " " not in value:
            return datetime.strptime(value, "%Y-%m-%d").date()
    except (AttributeError, ValueError):
        pass
    raise ConfigError(f"{value!r} is not a day written year-month-day")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class WeeklySchedule:
    """A weekly job schedule at a local wall-clock time, accounting for daylight saving time."""

    weekday: str
    at: time
    zone: str

    def fires_on(self, day: date) -> bool:
        """Return whether the job is scheduled to run on `day`."""
        return _WEEKDAYS[day.weekday()] == self.weekday

    def day_on_or_after(self, day: Column) -> Column:
        """Return the first scheduled date on or after `day`."""
        return F.next_day(F.date_sub(day, 1), self.weekday)

    def firing_day(self, utc_ts: Column) -> Column:
        """Return the local date of the first scheduled run at or after a UTC `timestamp_ntz`."""
        # In time zones behind UTC, the previous calendar day's run may not have started yet.
        candidate = self.day_on_or_after(F.date_sub(utc_ts.cast("date"), 1))
        second_of_day = self.at.hour * 3600 + self.at.minute * 60 + self.at.second
        local_ts = F.timestamp_seconds(
            F.unix_date(candidate).cast("bigint") * 86_400 + second_of_day
        )
        # `convert_timezone` would be shorter, but repeats the time zone lookup for every row.
        scheduled_micros = F.unix_micros(F.to_utc_timestamp(local_ts, self.zone))
        is_upcoming = (
            F.timestamp_diff(
                "MICROSECOND", timestamp_ntz_literal(datetime(1970, 1, 1)), utc_ts
            )
            <= scheduled_micros
        )
        return F.when(is_upcoming, candidate).otherwise(F.date_add(candidate, 7))
