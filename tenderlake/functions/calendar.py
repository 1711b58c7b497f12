"""Helpers for dates in the publisher's time zone and yyyyMM periods."""

import re
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

LOCAL_ZONE = ZoneInfo("America/Costa_Rica")

# The library never reads the system clock, which keeps results reproducible. Entry points default
# to this timestamp; the CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2026, 10, 1, 3, 0, tzinfo=timezone.utc)
DEFAULT_TODAY = DEFAULT_RUN_TIME.astimezone(LOCAL_ZONE).date()

# About 90% of awards occur within this many days; tenders undecided for longer count as abandoned.
DECISION_DAYS = 90


def to_local_date(timestamp: datetime) -> date:
    """Convert a timezone-aware timestamp to a date in the publisher's time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"the run time {timestamp} needs a time zone")
    return timestamp.astimezone(LOCAL_ZONE).date()


def open_period(timestamp: datetime) -> str:
    """Return the period whose files the publisher is still updating as of `timestamp`."""
    return to_local_date(timestamp).strftime("%Y%m")


def periods_between(start_period: str, end_period: str) -> list[str]:
    """Return all periods from `start_period` to `end_period`, inclusive."""
    months = range(_month_number(start_period), _month_number(end_period) + 1)
    return [f"{month // 12:04d}{month % 12 + 1:02d}" for month in months]


def period_months_before(day: date, months: int) -> str:
    """Return the period `months` months before `day`, clamped to a minimum of 000001."""
    year, month = divmod(max(day.year * 12 + day.month - 1 - months, 0), 12)
    return f"{year:04d}{month + 1:02d}"


def last_day_of_period(period: str) -> date:
    """Return the last day of a yyyyMM period."""
    year, month = divmod(_month_number(period) + 1, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def _month_number(period: str) -> int:
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", period):
        raise ValueError(f"{period!r} is not a month written yyyyMM")
    return int(period[:4]) * 12 + int(period[4:]) - 1
