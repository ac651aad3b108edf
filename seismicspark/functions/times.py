"""Conversions between epoch milliseconds and UTC dates and timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1)


def _as_utc(dt: date) -> datetime:
    """Convert to a naive UTC datetime. Dates become midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(dt, datetime):
        return datetime(dt.year, dt.month, dt.day)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return _as_utc(datetime.now(UTC))


def epoch_ms(dt: date) -> int:
    """Convert `dt` to epoch milliseconds. Filtering a raw time column in this unit allows predicate pushdown."""
    return (_as_utc(dt) - _EPOCH) // timedelta(milliseconds=1)


def utc_literal(dt: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{_as_utc(dt).isoformat()}'")


def utc_time(milliseconds: Column | str) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MILLISECOND", milliseconds, utc_literal(_EPOCH))


def epoch_seconds(timestamp_col: str) -> Column:
    return (F.col(timestamp_col) - utc_literal(_EPOCH)).cast("long")


def utc_date_sql(milliseconds: str) -> str:
    return f"date_from_unix_date(int(floor(({milliseconds}) / {DAY_MS})))"


def utc_date(milliseconds: str) -> Column:
    return F.expr(utc_date_sql(milliseconds))


def utc_month(milliseconds: str) -> Column:
    return F.trunc(utc_date(milliseconds), "month")


def in_time_range(milliseconds: str, start: date, end: date) -> Column:
    """Check whether an epoch-millisecond column is between `start` (inclusive) and `end` (exclusive)."""
    return F.expr(
        f"{milliseconds} >= {epoch_ms(start)} AND {milliseconds} < {epoch_ms(end)}"
    )
