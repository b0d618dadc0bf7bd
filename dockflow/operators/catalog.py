"""Catalog shaping: concatenating city catalogs and fitting the row store's widths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.latest import current_by_station
from dockflow.schemas import STATION_KEY, STATION_WIDTHS


def union_catalogs(*catalogs: DataFrame) -> DataFrame:
    """Concatenate city catalogs (UNION ALL, by column name)."""
    out = catalogs[0]
    for c in catalogs[1:]:
        out = out.unionByName(c)
    return out


def fit_string_widths(df: DataFrame, widths: Mapping[str, int] = STATION_WIDTHS) -> DataFrame:
    """Cut strings to their declared widths in Unicode code points; nulls unchanged."""
    out = df
    for col, n in widths.items():
        if col in df.columns:
            out = out.withColumn(col, F.substring(F.col(col), 1, int(n)))
    return out


def with_feed_stations(stations: DataFrame, readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Complete a stations table with those that report in one of ``cities`` and are missing from it.

    A new station takes its name, address and place from its newest reading
    (``FEED_STATION_FIELDS``). Stations in the table stay as they are.
    ``source`` tells where each comes from: ``catalog`` or ``feed``.
    """
    known = stations if "source" in stations.columns else stations.withColumn("source", F.lit("catalog"))
    reported = current_by_station(readings).select(
        F.col("contract_name").alias("city"), "number", "name", "address", F.col("position.lat").alias("latitude"),
        F.col("position.lng").alias("longitude"), F.lit("feed").alias("source"))
    missing = reported.join(cities.distinct(), "city", "left_semi").join(known, STATION_KEY, "left_anti")
    return known.unionByName(missing)
