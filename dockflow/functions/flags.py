"""Card flags: null means false, never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(status) -> Column:
    """True only when the status is exactly ``OPEN``."""
    return _col(status).eqNullSafe(F.lit("OPEN"))


def is_true(flag) -> Column:
    """True only when a boolean is true; null gives false."""
    return _col(flag).eqNullSafe(F.lit(True))
