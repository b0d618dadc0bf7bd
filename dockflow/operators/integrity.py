"""Key rules of the stations and fact tables, as DataFrame checks.

A row store rejects a bad insert; here the checks return the offending rows
so a job can report them and keep them out of its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.schemas import STATION_KEY


def _any_null(cols: Sequence[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def primary_key_check(df: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Keys that occur more than once or have a null part, with their row count ``n``.

    Grouping treats null as equal to null; identical rows still count apart.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | _any_null(keys))


def split_by_key(df: DataFrame, keys: Sequence[str] = STATION_KEY) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by primary-key rules.

    Every row of a key that repeats or has a null part is rejected; the other
    rows are accepted. The key counts are one row per key, joined back on the
    key, so no group of rows is ever gathered in one place.
    """
    known = df.where(~_any_null(keys))
    counts = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    single = counts.where(F.col("_n") == 1).drop("_n")
    repeated = counts.where(F.col("_n") > 1).drop("_n")
    accepted = known.join(single, list(keys), "left_semi")
    rejected = known.join(repeated, list(keys), "left_semi").unionByName(df.where(_any_null(keys)))
    return accepted, rejected


def station_keys(stations: DataFrame, city: str = "city", number: str = "number") -> DataFrame:
    """Distinct non-null ``(city, number)`` keys of a catalog."""
    return (
        stations.where(F.col(city).isNotNull() & F.col(number).isNotNull())
        .select(F.col(city).alias("_city"), F.col(number).alias("_number"))
        .distinct()
    )


def orphans(
    facts: DataFrame,
    stations: DataFrame,
    fact_city: str = "contract_name",
    fact_number: str = "number",
) -> DataFrame:
    """Facts whose (city, number) is missing from the catalog.

    As with a SQL foreign key, a fact with a null part passes. Strings are
    compared exactly.
    """
    keys = station_keys(stations)
    known = facts.where(F.col(fact_city).isNotNull() & F.col(fact_number).isNotNull())
    cond = (F.col(fact_city) == F.col("_city")) & (F.col(fact_number) == F.col("_number"))
    return known.join(keys, cond, "left_anti")


def without_orphans(
    facts: DataFrame, stations: DataFrame, fact_city: str = "contract_name", fact_number: str = "number"
) -> DataFrame:
    """Facts that satisfy the foreign key (null parts included)."""
    keys = station_keys(stations)
    cond = (F.col(fact_city) == F.col("_city")) & (F.col(fact_number) == F.col("_number"))
    has_null = F.col(fact_city).isNull() | F.col(fact_number).isNull()
    return facts.join(keys, cond, "left").where(has_null | F.col("_city").isNotNull()).drop("_city", "_number")


def foreign_key_check(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """The facts a foreign key on (contract_name, number) would reject."""
    return orphans(facts, stations).select("date", "contract_name", "number", "hour")
