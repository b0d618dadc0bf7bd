"""Hourly station facts from readings.

Per (date, contract_name, number, hour) of ``last_update``: the greatest
capacity and the means of bikes and free docks, truncated toward zero. Every
reading counts, repeats and closed stations included. The means are computed
as exact integer ``sum DIV count`` instead of a floating average, so 2.75
gives 2 and no rounding error can move a value across an integer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.timeparts import local_date, local_hour
from dockflow.operators.filters import filter_contract_in


def with_date_hour(df: DataFrame, tz: str = "UTC", col: str = "last_update") -> DataFrame:
    """Add ``date`` and ``hour`` (0-23) of ``col`` as wall-clock time in ``tz``."""
    return df.withColumn("date", local_date(col, tz)).withColumn("hour", local_hour(col, tz))


def truncated_mean(col: str) -> Column:
    """Mean of the non-null values truncated toward zero, null when there are none."""
    return F.expr(f"CAST(sum(CAST(`{col}` AS BIGINT)) DIV nullif(count(`{col}`), 0) AS INT)")


def hourly_facts(readings: DataFrame, group: Sequence[str] = ("date", "contract_name", "number", "hour")) -> DataFrame:
    """Aggregate readings that already carry ``date`` and ``hour``."""
    return readings.groupBy(*group).agg(
        F.max("bike_stands").alias("bike_stands"),
        truncated_mean("available_bikes").alias("mean_available_bikes"),
        truncated_mean("available_bike_stands").alias("mean_available_stands"),
    )


def hourly_rollup(
    readings: DataFrame,
    contracts: Iterable[str] | None = ("bruxelles", "namur"),
    tz: str = "UTC",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Hourly facts for the given cities (``None``: every non-null city).

    Null number, date or hour form their own groups. ``extra_keys`` are
    grouped on first, such as ``ingest_day`` for a multi-day backfill.
    """
    kept = filter_contract_in(readings, contracts)
    dated = with_date_hour(kept, tz)
    return hourly_facts(dated, (*extra_keys, "date", "contract_name", "number", "hour"))


def empty_full_counts(
    readings: DataFrame, contracts: Iterable[str] | None = ("bruxelles", "namur"), tz: str = "UTC"
) -> DataFrame:
    """Per station and hour: readings, readings with no bike, readings with no free dock.

    A rider meets an empty station when ``available_bikes`` is 0 and a full
    one when ``available_bike_stands`` is 0; ``known_bikes`` and
    ``known_stands`` count the readings where each value is present.
    """
    dated = with_date_hour(filter_contract_in(readings, contracts), tz)
    bikes, stands = F.col("available_bikes"), F.col("available_bike_stands")
    return dated.groupBy("date", "contract_name", "number", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(bikes).alias("known_bikes"),
        F.count(F.when(bikes == 0, 1)).alias("empty"),
        F.count(stands).alias("known_stands"),
        F.count(F.when(stands == 0, 1)).alias("full"),
    )


def city_hourly_totals(facts: DataFrame) -> DataFrame:
    """Per city, date and hour: stations reporting and their summed capacity, bikes and free docks."""
    return facts.groupBy("date", "contract_name", "hour").agg(
        F.count("number").alias("stations"),
        F.sum("bike_stands").alias("capacity"),
        F.sum("mean_available_bikes").alias("bikes"),
        F.sum("mean_available_stands").alias("free_docks"),
    )


def hourly_profile(facts: DataFrame) -> DataFrame:
    """Per station and hour of day, how its hourly means spread across dates.

    ``days`` counts the dates with a fact for that hour; ``avg_bikes`` and
    ``avg_free_docks`` average the hourly means over those dates, and
    ``min_bikes`` and ``max_bikes`` give their range. A station is typically
    empty at an hour when even ``max_bikes`` is low. Facts without a date,
    station or hour are left out.
    """
    known = facts.where(F.col("date").isNotNull() & F.col("number").isNotNull() & F.col("hour").isNotNull())
    return known.groupBy("contract_name", "number", "hour").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("mean_available_bikes").alias("min_bikes"),
        F.avg("mean_available_bikes").alias("avg_bikes"),
        F.max("mean_available_bikes").alias("max_bikes"),
        F.avg("mean_available_stands").alias("avg_free_docks"),
    )
