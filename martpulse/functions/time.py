"""UTC date parts. The jobs set the session zone to UTC (``martpulse.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def two_digit_hour(ts: Column) -> Column:
    """'00' to '23'."""
    return F.date_format(ts, "HH")


def two_digit_minute(ts: Column) -> Column:
    return F.date_format(ts, "mm")


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """floor(epoch seconds / ``seconds``), computed exactly on microseconds."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide window, aligned to the epoch, holding ``ts``."""
    return F.timestamp_micros(epoch_bucket(ts, seconds) * F.lit(seconds * 1_000_000))


# Seconds since the epoch of 0001-01-01 and 9999-12-31, the range of days that reports can show.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def time_of(epoch: Column, per_second: int) -> Column:
    """The timestamp of an epoch number in units of 1 / ``per_second`` s; null outside the years 1 to 9999."""
    inside = epoch.between(FIRST_SECOND * per_second, LAST_SECOND * per_second)
    return F.when(inside, F.timestamp_micros(epoch * F.lit(1_000_000 // per_second)))
