"""Helpers for the current UTC time and arithmetic on ``yyyy-MM`` month keys."""

from datetime import UTC, datetime


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_month(timestamp: datetime) -> str:
    """Format ``timestamp`` as a month key."""
    return f"{timestamp.year:04d}-{timestamp.month:02d}"


def month_start(month: str) -> datetime:
    """Return midnight on the first day of the month."""
    return datetime.strptime(month, "%Y-%m")


def shift_month(month: str, offset: int) -> str:
    """Return the month key ``offset`` months later, or earlier if ``offset`` is negative."""
    start = month_start(month)
    year, month_index = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return format_month(datetime(year, month_index + 1, 1))


def month_range(first: str, last: str) -> list[str]:
    """Return all month keys from ``first`` to ``last``, inclusive."""
    start, end = month_start(first), month_start(last)
    if end < start:
        raise ValueError(f"{last} lies before {first}")
    return [
        shift_month(first, offset)
        for offset in range((end.year - start.year) * 12 + end.month - start.month + 1)
    ]
