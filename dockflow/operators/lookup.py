"""Station cards: bikes, free docks and flags for requested station names.

A lookup of one name becomes a join of a table of requested names with the
current view, so every listed name is answered in one job and a name without
readings gives a card with ``found = false`` instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.flags import is_open, is_true


def status_flags(df: DataFrame) -> DataFrame:
    """Add ``is_open`` (status exactly OPEN), ``has_banking`` and ``has_bonus``; null gives false."""
    return (
        df.withColumn("is_open", is_open("status"))
        .withColumn("has_banking", is_true("banking"))
        .withColumn("has_bonus", is_true("bonus"))
    )


def station_lookup(current: DataFrame, requests: DataFrame, city_col: str | None = "contract_name") -> DataFrame:
    """One card per distinct request ``(city, name)``.

    ``current`` has one row per name (and city) with the current values.
    Requests match exactly on city and name. When ``city_col`` is None the
    current view is keyed by name only.
    """
    asked = requests.select("city", "name").distinct()
    cur = current.select(
        *([F.col(city_col).alias("_city")] if city_col else []),
        F.col("name").alias("_name"),
        "available_bikes",
        "available_bike_stands",
        "status",
        "banking",
        "bonus",
        F.lit(True).alias("_found"),
    )
    cond = asked["name"] == cur["_name"]
    if city_col:
        cond = cond & (asked["city"] == cur["_city"])
    joined = asked.join(cur, cond, "left")
    return joined.select(
        "city",
        "name",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "available_bikes",
        "available_bike_stands",
        is_open("status").alias("is_open"),
        is_true("banking").alias("has_banking"),
        is_true("bonus").alias("has_bonus"),
    )
