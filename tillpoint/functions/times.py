"""Time helpers that do not depend on the session time zone.

Store days are UTC days. Spark's date functions follow the session time zone, so these
helpers work from epoch seconds instead and give the same answer on any cluster.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.functions.columns import ColumnOrName, to_col

SECONDS_PER_DAY = 86400


def utc_timestamp(value: str | datetime | date) -> Column:
    """Literal timestamp; text or naive datetimes are read as UTC."""
    if isinstance(value, datetime):
        dt = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    elif isinstance(value, date):
        dt = datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    else:
        dt = datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
        if dt.tzinfo is None:
            dt = dt.replace(tzinfo=timezone.utc)
    return F.lit(dt.astimezone(timezone.utc).isoformat()).cast("timestamp")


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(to_col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_midnight(ts: ColumnOrName) -> Column:
    """Start of the UTC day holding a timestamp."""
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(to_col(ts)) / F.lit(micros_per_day)) * F.lit(micros_per_day))


def days_before(ts: ColumnOrName, days: int) -> Column:
    return to_col(ts) - F.make_dt_interval(F.lit(days))


def hours_after(ts: ColumnOrName, hours: int) -> Column:
    return to_col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def utc_format(ts: ColumnOrName, fmt: str) -> Column:
    """Formats a timestamp's UTC wall-clock time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(to_col(ts), F.current_timezone()), fmt)
