"""Hourly facts that can be merged: counts, sums and quantile sketches.

A truncated mean of one day cannot be combined with that of another. Counts
and sums can, exactly, and so can KLL sketches, within their rank error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.filters import filter_contract_in
from dockflow.operators.rollup import with_date_hour
from dockflow.schemas import FACT_KEY

#: Size of a sketch: ranks are off by less than 0.01, and groups of fewer values are exact.
SKETCH_SIZE = 1000
QUANTILES = {"bikes_p10": 0.1, "bikes_p50": 0.5, "bikes_p90": 0.9}


def mergeable_facts(
    readings: DataFrame, contracts: Iterable[str] | None = None, tz: str = "UTC", extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Per station and hour: the number of known bike counts, their sum and their sketch."""
    dated = with_date_hour(filter_contract_in(readings, contracts), tz)
    bikes = F.col("available_bikes").cast("bigint")
    return dated.groupBy(*extra_keys, *FACT_KEY).agg(
        F.count(bikes).alias("readings"), F.sum(bikes).alias("bikes"),
        F.kll_sketch_agg_bigint(bikes, F.lit(SKETCH_SIZE)).alias("sketch"))


def merged_facts(facts: DataFrame) -> DataFrame:
    """Facts of any number of days as one row per station and hour, with mean and quantiles.

    The mean is exact and does not depend on the order of merging. Without a
    known bike count, ``readings`` is 0 and the rest is null.
    """
    merged = facts.groupBy(*FACT_KEY).agg(
        F.sum("readings").alias("readings"), F.sum("bikes").alias("bikes"),
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    known = F.col("readings") > 0
    return merged.select(
        *FACT_KEY, "readings", F.when(known, F.col("bikes") / F.col("readings")).alias("mean_bikes"),
        *[F.when(known, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))).cast("int").alias(name)
          for name, q in QUANTILES.items()])
