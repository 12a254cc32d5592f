"""Calendar parts of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    value = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(value) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_day(c), "month")
