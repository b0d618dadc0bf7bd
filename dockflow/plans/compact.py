"""Jobs that keep months of the log small: changes only, and hourly facts that merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dockflow.functions.timeparts import utc_date
from dockflow.operators import changes, quantiles
from dockflow.operators.parse import parse_readings
from dockflow.schemas import READING_POSITION, reading_fields
from dockflow.session import run_dir, table_path
from dockflow.sources.log import log_day_scan, read_log
from dockflow.sources.sinks import overwrite_day, overwrite_partitions


def _of_days(log: DataFrame, day: str | dt.date | None) -> tuple[DataFrame, dt.date | None]:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (log if d is None else log_day_scan(log, d)), d


def _store(rows: DataFrame, path: str, day: dt.date | None) -> DataFrame:
    """Replace the named day, or every day in ``rows``, and read the whole table."""
    if day is None:
        overwrite_partitions(rows, path, ["ingest_day"])
    else:
        overwrite_day(rows, path, "ingest_day", day)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_changes(log: DataFrame, path: str, day: str | dt.date | None = None) -> DataFrame:
    """Write the changes-only log of all days, or of one; return what is stored.

    Stations of a city are seen in the same messages, so their frames lie side
    by side in the files, where equal lists of positions compress well.
    """
    messages, d = _of_days(log, day)
    frames = changes.change_log(parse_readings(messages)).withColumn("ingest_day", utc_date("hour"))
    order = ["ingest_day", "hour", "contract_name", "number"]
    return _store(frames.repartitionByRange(*order).sortWithinPartitions(*order, "stretch"), path, d)


def store_hourly_sketches(log: DataFrame, path: str, day: str | dt.date | None = None) -> DataFrame:
    """Write mergeable hourly facts of each ingest day, or of one; return what is stored."""
    messages, d = _of_days(log, day)
    fields = reading_fields("contract_name", "number", "available_bikes", "last_update")
    readings = parse_readings(messages, fields).withColumn("ingest_day", utc_date("timestamp"))
    return _store(quantiles.mergeable_facts(readings, extra_keys=["ingest_day"]), path, d)


def change_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the log as changes only; one row per run of equal readings of a station."""
    log = read_log(spark, table_path(root, "snapshot_log"))
    found = changes.stretches(store_changes(log, run_dir(spark, "change_log")))
    return found.select(*READING_POSITION, *changes.FIELDS, "last_seen", "readings")


def hourly_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean and approximate quantiles of bikes per station and hour, merged from the facts of each day."""
    log = read_log(spark, table_path(root, "snapshot_log"))
    return quantiles.merged_facts(store_hourly_sketches(log, run_dir(spark, "hourly_quantiles")))
