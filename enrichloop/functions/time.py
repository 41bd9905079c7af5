"""Time arithmetic in microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichloop.config import MICROS_PER_DAY, MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(_col(ts))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(to_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (to_micros(later) - to_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def shift(ts: Column | str, us: int) -> Column:
    """An instant moved by a fixed number of microseconds."""
    return from_micros(to_micros(ts) + F.lit(us))
