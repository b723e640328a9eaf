"""UTC calendar buckets of timestamps, independent of the session time zone.

All buckets are computed on microseconds since the epoch with integer
arithmetic, so they stay inside generated code and give the same answer
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unix_day(ts) -> Column:
    """Days since 1970-01-01 of the UTC date."""
    micros = F.unix_micros(_c(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def day_utc(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(unix_day(ts))


def hour_start_utc(ts) -> Column:
    """The start of the UTC clock hour holding a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_of_day_utc(ts) -> Column:
    """The UTC hour 0 to 23."""
    micros = F.unix_micros(_c(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def week_start_utc(ts) -> Column:
    """The Monday (UTC) of the week holding a timestamp.

    1970-01-01 was a Thursday, so a date's offset from its Monday is
    ``(unix_day + 3) mod 7``.
    """
    d = unix_day(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (fractions dropped)."""
    gap = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return ((gap - F.pmod(gap, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def time_bucket(ts, hours: int) -> Column:
    """Index of the ``hours``-wide UTC slice holding a timestamp (days for 24)."""
    micros = F.unix_micros(_c(ts))
    width = hours * MICROS_PER_HOUR
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")
