"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def periods_since_epoch(ts_col: str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` since the Unix epoch."""
    return F.floor(F.unix_seconds(ts_col) / period_seconds)


def utc_hour(ts_col: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        periods_since_epoch(ts_col, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(ts_col: str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        periods_since_epoch(ts_col, SECONDS_PER_DAY).cast("int")
    )


def utc_month(ts_col: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts_col), "month")


def utc_quarter(ts_col: str) -> Column:
    """Return the first day of the timestamp's UTC quarter."""
    return F.trunc(utc_date(ts_col), "quarter")
