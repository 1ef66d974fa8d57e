"""Time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (a timestamp)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_end(start: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * MICROS_PER_SECOND))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def millis_between(later: Column, earlier: Column) -> Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("long")


def parse_duration(duration: str) -> int:
    """Seconds in a duration written as '<n> <unit>' (second, minute, hour, day)."""
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * factor
