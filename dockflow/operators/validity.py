"""From when to when each catalog entry was valid, and the entry valid at a given hour.

A delivery is a city's whole catalog of one moment. What consecutive
deliveries say alike is one entry with one span of validity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.integrity import split_by_key
from dockflow.sources.catalog import catalog_json_scan

#: What an entry says of its station.
ENTRY = ["name", "address", "latitude", "longitude"]


def delivered_stations(files: DataFrame) -> DataFrame:
    """Stations of each delivery: ``city``, ``delivered_at``, ``number`` and the columns of ENTRY.

    ``files`` has ``city``, ``delivered_at`` and ``body``. A key that repeats
    within a delivery or has a null part is missing from that delivery.
    """
    scanned = catalog_json_scan(files.withColumn("delivery", F.struct("city", "delivered_at")), city="delivery")
    rows = scanned.select("city.city", "city.delivered_at", "number", *ENTRY)
    return split_by_key(rows, ["city", "delivered_at", "number"])[0]


def catalog_history(files: DataFrame) -> DataFrame:
    """One row per entry and span: ``city``, ``number``, ENTRY, ``valid_from`` and ``valid_to``.

    ``valid_to`` is the first delivery of the city that no longer holds the
    entry, or null. An entry that returns after a change or a gap starts a new
    row. Deliveries without stations count.
    """
    # A city has few deliveries and a station one row in each, so these windows stay small.
    by_city = Window.partitionBy("city").orderBy("delivered_at")
    deliveries = files.select("city", "delivered_at").distinct().select(
        "city", "delivered_at", F.row_number().over(by_city).alias("nth"), F.lead("delivered_at").over(by_city).alias("next_at"))
    by_station = Window.partitionBy("city", "number").orderBy("nth")
    before = F.lag(F.struct("nth", F.struct(*ENTRY).alias("entry"))).over(by_station)
    continued = (before["nth"] == F.col("nth") - 1) & before["entry"].eqNullSafe(F.struct(*ENTRY))
    spans = delivered_stations(files).join(deliveries, ["city", "delivered_at"]).withColumn(
        "starts", F.when(continued, 0).otherwise(1)).withColumn("span", F.sum("starts").over(by_station))
    return spans.groupBy("city", "number", "span").agg(
        *[F.min_by(c, "nth").alias(c) for c in ENTRY],
        F.min("delivered_at").alias("valid_from"),
        F.max_by("next_at", "nth").alias("valid_to"),
    ).drop("span")


def as_of(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add to each hourly fact the entry that was valid at the start of its hour (UTC).

    ``name``, ``address``, ``latitude``, ``longitude`` and ``valid_from`` are
    null where no entry was valid, where a key is null and where the hour is
    not 0 to 23. Every fact stays, repeated ones included.

    Each hour of a station is looked up once: its entries and hours are put in
    order of time, and an hour takes the last entry before it.
    """
    key = ["contract_name", "number", "date", "hour"]
    hours = facts.where("hour between 0 and 23").select(*key).dropna().distinct()
    entry = F.struct(*ENTRY, "valid_from", "valid_to")
    starts = history.select(
        F.col("city").alias("contract_name"), "number", F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("int").alias("hour"), F.col("valid_from").alias("at"), entry.alias("entry"))
    at = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + F.col("hour") * 3600)
    line = hours.withColumn("at", at).unionByName(starts, allowMissingColumns=True)
    so_far = Window.partitionBy("contract_name", "number").orderBy("at", F.col("hour").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = line.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where("hour is not null")
    found = last.where("entry.valid_to is null or entry.valid_to > at").select(*key, "entry")
    return facts.join(found, key, "left").select(
        *[facts[c] for c in facts.columns], *[F.col("entry")[c].alias(c) for c in [*ENTRY, "valid_from"]])
