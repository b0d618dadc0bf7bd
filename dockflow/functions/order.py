"""Ordering of readings and tumbling windows of message time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.schemas import NEWEST_ORDER


def newest_order(columns: Sequence[str] = NEWEST_ORDER) -> Column:
    """Struct that is greater for a newer reading.

    Spark compares structs field by field with null lowest, which is exactly
    the "newest" rule: greatest last_update, then message time and position.
    The struct itself is never null, so a reading without last_update still
    takes part.
    """
    return F.struct(*[F.col(c) for c in columns])


def window_start(ts, seconds: int = 10) -> Column:
    """Start of the epoch-aligned tumbling window ``[k*s, (k+1)*s)`` holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(col)
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, width))
