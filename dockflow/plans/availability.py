"""Jobs that tell riders and crews where bikes are, were and will be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import availability, forecast, rollup
from dockflow.operators.integrity import split_by_key
from dockflow.operators.parse import parse_readings
from dockflow.plans.streams import finish
from dockflow.schemas import BATCH_READING_FIELDS, STATION_KEY, reading_fields
from dockflow.session import read_table, run_dir, saved, table_path
from dockflow.sources.catalog import catalog_json_scan
from dockflow.sources.log import log_stream_source, read_log
from dockflow.streaming import alerts

DAY = "2024-10-27"
NOON = dt.datetime(2024, 10, 27, 12, tzinfo=dt.timezone.utc)


def availability_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """What was known of every station at each ten-minute mark of the day, for charts and models."""
    log = read_log(spark, table_path(root, "snapshot_log"))
    fields = ["available_bikes", "available_bike_stands", "status"]
    timeline = availability.availability_timeline(availability.plausible_station_readings(log, fields), DAY)
    return timeline.select("mark", "contract_name", "number", *fields, "last_update", "age_ms")


def nearest_station_with_bikes(spark: SparkSession, root: str) -> DataFrame:
    """For each reading of an empty station, the nearest one of its city that had a bike at that moment."""
    log = read_log(spark, table_path(root, "metro_log"))
    readings = parse_readings(log, reading_fields("contract_name", "number", "available_bikes"))
    places = saved(catalog_json_scan(read_table(spark, root, "metro_catalog")), "catalog-rows")
    return availability.nearest_with_bikes(
        readings.where("contract_name is not null and number is not null"), split_by_key(places, STATION_KEY)[0])


def availability_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Bikes at every station one hour ahead, forecast at each ten-minute mark of the afternoon."""
    log = read_log(spark, table_path(root, "metro_log"))
    readings = availability.plausible_station_readings(log, ["available_bikes"])
    return forecast.bike_forecasts(availability.availability_timeline(readings, DAY, values=("available_bikes",)), NOON)


def station_profile_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Four groups of stations by how full they are in each hour of the day."""
    readings = parse_readings(read_log(spark, table_path(root, "metro_log")), BATCH_READING_FIELDS)
    facts = rollup.hourly_rollup(readings, contracts=None).where(
        (F.col("date") == F.lit(DAY).cast("date")) & F.col("number").isNotNull())
    return forecast.profile_clusters(facts)


def resume_alerts(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    """Start (or resume from the checkpoint in ``out``) the alerts over what has arrived; return those that hold."""
    readings = availability.plausible_station_readings(log_stream_source(spark, log_path), ["available_bikes"])
    known = readings.where("last_update is not null and available_bikes is not null")
    finish(alerts.empty_station_alerts(known, f"{out}/alerts", f"{out}/checkpoint", available_now=True))
    return alerts.current_alerts(spark.read.schema(alerts.VERSIONS).parquet(f"{out}/alerts"))


def empty_station_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """One alert per station and outage of half an hour or more, raised by a stream over the log."""
    return resume_alerts(spark, table_path(root, "metro_log"), run_dir(spark, "empty_station_alerts"))
