"""Time column expressions that do not depend on the session time zone.

All arithmetic runs on microseconds since the epoch (``unix_micros``), so a UTC
date, a bucket start or a Berlin wall-clock hour is the same whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Buckets are aligned to Monday 2000-01-03 00:00:00 UTC, as the bar store has
# always aligned them (3-hour buckets start at 00:00, 7-day buckets on Mondays).
BUCKET_ORIGIN_SECONDS = 946_857_600

SESSION_ZONE = "Europe/Berlin"
SESSION_OPEN_HOUR = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_floor_div(micros(ts), MICROS_PER_DAY).cast("int"))


def utc_period(ts: str | Column) -> Column:
    """UTC month of an instant as 'yyyy-MM'; the store's partition value."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def wall_micros(ts: str | Column, zone: str = SESSION_ZONE) -> Column:
    """Local wall-clock time in ``zone`` as microseconds of a naive clock."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts: str | Column, zone: str = SESSION_ZONE) -> Column:
    return F.date_from_unix_date(_floor_div(wall_micros(ts, zone), MICROS_PER_DAY).cast("int"))


def local_hour(ts: str | Column, zone: str = SESSION_ZONE) -> Column:
    return (F.pmod(wall_micros(ts, zone), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def bucket_start(ts: str | Column, width_seconds: int, origin_seconds: int = BUCKET_ORIGIN_SECONDS) -> Column:
    """Start of the fixed-width bucket holding ``ts``, aligned to ``origin_seconds``."""
    m = micros(ts)
    width = width_seconds * MICROS_PER_SECOND
    return F.timestamp_micros(m - F.pmod(m - F.lit(origin_seconds * MICROS_PER_SECOND), F.lit(width)))


def to_instant(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """Parse a UTC instant given as text, date or datetime into an aware datetime."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)
    text = value.strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)


def instant_lit(value: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    inst = to_instant(value)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = inst - epoch
    us = (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(us))


def period_of(value: str | _dt.datetime | _dt.date) -> str:
    """The 'yyyy-MM' partition value of a UTC instant, computed on the driver."""
    inst = to_instant(value).astimezone(_dt.timezone.utc)
    return f"{inst.year:04d}-{inst.month:02d}"


def front_month(d: str | Column, roll_day: int = 20) -> Column:
    """Quarterly contract month 'yyyyMM' that is front month on date ``d``.

    The contract of a quarter month (March, June, September, December) is held
    through ``roll_day`` of that month and rolled to the next quarter after it.
    """
    d = _col(d)
    quarter_month = F.add_months(F.trunc(d, "quarter"), 2)
    rolled = (F.month(d) % 3 == 0) & (F.dayofmonth(d) > roll_day)
    contract = F.when(rolled, F.add_months(quarter_month, 3)).otherwise(quarter_month)
    return F.date_format(contract, "yyyyMM")
