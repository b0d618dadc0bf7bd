"""Dates and hours of timestamps, independent of the session time zone.

Spark's ``to_date`` and ``hour`` follow the session time zone. These helpers
work on epoch microseconds with exact integer arithmetic instead, so a job
gives the same result in any session. Local wall-clock parts use
``from_utc_timestamp``, which shifts an instant by the zone's offset at that
instant; on the night the clocks go back, two UTC hours map to one local hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
# Milliseconds that fit a timestamp, which counts microseconds in 64 bits.
_MAX_MS = (2**63 - 1) // 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms) -> Column:
    """Exact timestamp of epoch milliseconds, keeping the fraction; null outside a timestamp's range."""
    return F.timestamp_millis(F.when(_col(ms).between(-_MAX_MS, _MAX_MS), _col(ms)))


def _date_of_micros(us: Column) -> Column:
    days = (us - F.pmod(us, F.lit(_DAY_US))) / F.lit(_DAY_US)
    return F.date_from_unix_date(days.cast("int"))


def _hour_of_micros(us: Column) -> Column:
    return F.floor(F.pmod(us, F.lit(_DAY_US)) / F.lit(_HOUR_US)).cast("int")


def utc_date(ts) -> Column:
    return _date_of_micros(F.unix_micros(_col(ts)))


def utc_hour(ts) -> Column:
    return _hour_of_micros(F.unix_micros(_col(ts)))


def is_utc(tz: str) -> bool:
    """True when ``tz`` names UTC itself, so no zone conversion is needed."""
    return tz.upper() in ("UTC", "Z", "+00:00", "GMT")


def _local_micros(ts, tz: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts, tz: str) -> Column:
    if is_utc(tz):
        return utc_date(ts)
    return _date_of_micros(_local_micros(ts, tz))


def local_hour(ts, tz: str) -> Column:
    if is_utc(tz):
        return utc_hour(ts)
    return _hour_of_micros(_local_micros(ts, tz))
