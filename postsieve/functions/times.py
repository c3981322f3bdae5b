"""UTC calendar arithmetic that does not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import date, timedelta


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def utc_week(timestamp: str) -> str:
    """Return the index of the epoch-aligned seven-day window that contains the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {7 * 86400})"


def is_on_days(timestamp: str, days: Iterable[date]) -> str:
    """Check whether the timestamp falls on one of the days, using range comparisons to allow predicate pushdown."""
    return " OR ".join(
        f"({timestamp} >= TIMESTAMP '{day}T00:00:00Z' AND {timestamp} < TIMESTAMP '{day + timedelta(1)}T00:00:00Z')"
        for day in days
    )


def period_start(timestamp: str, seconds: int) -> str:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return (
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {seconds}) * {seconds})"
    )


def timestamp_literal(micros: int | None) -> str:
    """Return a timestamp literal. Python code passes timestamps as epoch microseconds, which have no time zone."""
    return (
        "CAST(NULL AS timestamp)" if micros is None else f"timestamp_micros({micros}L)"
    )
