"""Time helpers that do not depend on the session time zone.

Payload times are epoch milliseconds in a BIGINT; message times are TIMESTAMP
instants. Days and hours are always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated toward the past."""
    return F.floor(F.unix_micros(col(ts)) / 1000).cast("long")


def floor_to(x, step: int) -> Column:
    """x - x mod step, with the modulo taken toward the past (also for negative x)."""
    x = col(x)
    return x - F.pmod(x, F.lit(step).cast("long"))


def utc_date_of_ms(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(col(ms) / MS_PER_DAY).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / US_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """A TIMESTAMP truncated to the start of its UTC hour."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def utc_second(ts) -> Column:
    """A TIMESTAMP truncated to its whole second."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(1_000_000)))
