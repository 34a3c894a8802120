"""Timestamp arithmetic in integer epoch microseconds, so results are always in UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds. BUCKET_SECONDS is the resampling interval used to merge all instruments.
BUCKET_SECONDS = 10
HOUR = 3600
DAY = 86400

# Offsets beyond about 30,000 years are invalid and risk overflowing a timestamp.
_MAX_OFFSET_SECONDS = 10**12


def to_micros(seconds: float) -> int:
    """Convert seconds to integer microseconds."""
    return round(seconds * 1_000_000)


def as_utc(time: datetime) -> datetime:
    """Interpret a naive datetime as UTC, leaving timezone-aware datetimes unchanged."""
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _floor_micros_sql(time: str, seconds: float, offset: float = 0) -> str:
    micros = (
        f"(unix_micros({time}) + {to_micros(offset)})"
        if offset
        else f"unix_micros({time})"
    )
    return f"({micros} - pmod({micros}, {to_micros(seconds)}L))"


def _cell(time: str, seconds: float, offset: float = 0) -> str:
    return f"{_floor_micros_sql(time, seconds, offset)} DIV {to_micros(seconds)}L"


def time_bucket_id(time: str, seconds: float = BUCKET_SECONDS) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(time, seconds)})")


def overlapping_time_buckets(time: str, seconds: float) -> Column:
    """Return the index of the bucket containing a timestamp, counted from the epoch."""
    return F.expr(_cell(time, seconds))


def time_cells(
    start: str, end: str, seconds: float, before: float = 0, after: float = 0
) -> Column:
    """Return the indexes of the buckets that overlap ``[start - before, end + after]``."""
    return F.expr(
        f"sequence({_cell(start, seconds, -before)}, {_cell(end, seconds, after)}, 1L)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def to_day_seconds(time: str) -> Column:
    """Convert a timestamp to seconds since UTC midnight of the same day."""
    return F.expr(f"pmod(unix_micros({time}), {to_micros(DAY)}L) / 1e6")


def from_day_seconds(day: str, seconds: str) -> Column:
    """Add seconds, rounded to microseconds, to UTC midnight of the timestamp ``day``."""
    return F.expr(
        f"IF(abs({seconds}) < {_MAX_OFFSET_SECONDS},"
        f" timestamp_micros({_floor_micros_sql(day, DAY)} + floor(({seconds}) * 1e6 + 0.5D)), NULL)"
    )


def utc_date(time: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int({_cell(time, DAY)}))")
