"""The appended hourly history (``bike_hours``): repeats, conflicts and merges.

Daily runs append the day so far, so the same hour key is stored several
times. Keys compare null-safely, as ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.schemas import FACT_KEY, FACT_MEASURES, FACTS_SCHEMA

FACT_COLUMNS = [f.name for f in FACTS_SCHEMA.fields]


def _any_null(cols):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def history_latest_run(history: DataFrame) -> DataFrame:
    """Per hour key, the whole row with the greatest id (the last appended)."""
    payload = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    return history.groupBy(*FACT_KEY).agg(F.max_by(payload, F.col("id")).alias("_r")).select("_r.*")


def history_key_repeats(history: DataFrame) -> DataFrame:
    """Hour keys appended more than once or with a null part: n, min_id, max_id."""
    stats = history.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return stats.where((F.col("n") > 1) | _any_null(FACT_KEY))


def history_conflicting_repeats(history: DataFrame) -> DataFrame:
    """Hour keys whose rows carry more than one distinct measure triple.

    Two aggregation steps (per key and triple, then per key) instead of a
    distinct aggregate; both reduce on the map side.
    """
    per_version = history.groupBy(*FACT_KEY, *FACT_MEASURES).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(*FACT_KEY).agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("versions") > 1)


def replace_keys(history: DataFrame, facts: DataFrame) -> DataFrame:
    """History rows whose hour key does not occur in ``facts`` (null-safe)."""
    keys = facts.select(*FACT_KEY).distinct()
    cond = F.lit(True)
    for c in FACT_KEY:
        cond = cond & history[c].eqNullSafe(keys[c])
    return history.join(keys, cond, "left_anti")
