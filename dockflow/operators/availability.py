"""What was known of each station at a moment, and where its riders can go instead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.order import window_start
from dockflow.functions.payload import json_fields
from dockflow.operators.parse import flatten_reading, log_elements
from dockflow.operators.reports import implausible_time
from dockflow.schemas import NEWEST_ORDER, reading_fields
from dockflow.sources.log import day_bounds

STATION = ["contract_name", "number"]
EARTH_RADIUS_M = 6_371_000


def plausible_station_readings(log: DataFrame, fields: list[str]) -> DataFrame:
    """Readings of known stations whose clock is right, with the named fields of the feed.

    The clock is judged by the time as the message gives it, so a time outside
    a timestamp's range counts as wrong and not as missing.
    """
    schema = reading_fields(*STATION, "last_update", *fields)
    read = log_elements(log).withColumn("_reading", json_fields("element", schema)).drop("element")
    right = implausible_time(F.col("_reading.last_update"), F.unix_millis("timestamp")).isNull()
    return flatten_reading(read.where(right), "_reading", schema).where("contract_name is not null and number is not null")


def availability_timeline(readings: DataFrame, day: str | dt.date, step_minutes: int = 10,
                          values: tuple[str, ...] = ("available_bikes", "available_bike_stands", "status")) -> DataFrame:
    """The newest reading of each station at every ``step_minutes`` mark of a UTC day.

    Only messages stamped at or before a mark count, those of earlier days
    included, and a silent station keeps its last values. ``age_ms`` is the time
    from that reading's message to the mark.

    Readings are first reduced to one per station and step, so the running
    maximum over a day's marks orders at most that many rows of a station.
    """
    start, end = (int(bound.timestamp()) * 1_000_000 for bound in day_bounds(day))
    step = step_minutes * 60_000_000
    marks = (end - start) // step
    slot = F.greatest(F.ceil((F.unix_micros("timestamp") - F.lit(start)) / F.lit(step)), F.lit(0))
    newest = F.struct(*NEWEST_ORDER, *values)
    steps = readings.withColumn("_slot", slot).where(F.col("_slot") < marks).groupBy(*STATION, "_slot").agg(
        F.max(newest).alias("_newest"))
    order = Window.partitionBy(*STATION).orderBy("_slot")
    known = steps.select(
        *STATION, F.max("_newest").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_newest"),
        "_slot", (F.lead("_slot", 1, marks).over(order) - 1).alias("_last")
    ).select(*STATION, "_newest", F.explode(F.sequence("_slot", "_last")).alias("_slot"))
    mark = F.timestamp_micros(F.lit(start) + F.col("_slot") * F.lit(step))
    return known.select(mark.alias("mark"), *STATION, *[F.col(f"_newest.{v}").alias(v) for v in values],
                        F.col("_newest.last_update").alias("last_update"),
                        (F.unix_millis(mark) - F.unix_millis("_newest.timestamp")).alias("age_ms"))


def distance_m(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Great-circle distance in whole metres between two places in degrees."""
    north = F.sin(F.radians(to_latitude - latitude) / 2)
    east = F.sin(F.radians(to_longitude - longitude) / 2)
    chord = north * north + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * east * east
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("int")


def neighbours(stations: DataFrame) -> DataFrame:
    """For each station, the others of its city by distance, then number: ``numbers`` and their ``distances``.

    Stations without a place on the globe are left out. An array holds the
    stations of one city.
    """
    placed = stations.where("latitude between -90 and 90 and longitude between -180 and 180")
    cities = placed.groupBy("city").agg(F.collect_list(F.struct("number", "latitude", "longitude")).alias("_places"))
    others = F.filter("_places", lambda p: p["number"] != F.col("number"))
    ranked = F.array_sort(F.transform(others, lambda p: F.struct(
        distance_m(F.col("latitude"), F.col("longitude"), p["latitude"], p["longitude"]).alias("distance"),
        p["number"].alias("number"))))
    return placed.join(cities, "city").select("city", "number", ranked.alias("_ranked")).select(
        "city", "number", F.col("_ranked.number").alias("numbers"), F.col("_ranked.distance").alias("distances"))


def nearest_with_bikes(readings: DataFrame, stations: DataFrame, seconds: int = 10) -> DataFrame:
    """For each reading of an empty station, the nearest other station of the city that had a bike.

    A station had a bike if any of its readings in the same window of message
    time says so. ``nearest_number`` and ``distance_m`` are null if no placed
    station had one, or if the empty station has no place itself. Equal
    distances go to the lower number.

    The stations with bikes are gathered per city and window, which bounds a
    group by the size of a city, and meet the ranked neighbours as arrays, so
    pairs of stations never become rows.
    """
    moment = Window.partitionBy("contract_name", window_start("timestamp", seconds))
    with_bikes = F.collect_set(F.when(F.col("available_bikes") > 0, F.col("number"))).over(moment)
    empty = readings.withColumn("_with_bikes", with_bikes).where("available_bikes = 0")
    near = neighbours(stations).withColumnRenamed("city", "contract_name")
    found = empty.join(near, STATION, "left").withColumn(
        "nearest_number", F.get(F.array_intersect("numbers", "_with_bikes"), F.lit(0)))
    distance = F.get("distances", (F.array_position("numbers", F.col("nearest_number")) - 1).cast("int"))
    return found.select("partition", "offset", "pos", "timestamp", *STATION, "nearest_number", distance.alias("distance_m"))
