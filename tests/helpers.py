"""Builders for small hand-made logs, catalogs and name lists.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from dockflow.schemas import LOG_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=UTC)


def at(seconds: float, base: dt.datetime = BASE) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def station(number=1, city="bruxelles", name=None, bikes=5, stands=15, cap=20, status="OPEN",
            banking=False, bonus=False, last_update=None, **extra) -> dict:
    """One made-up feed element."""
    s = {
        "number": number,
        "contract_name": city,
        "name": name if name is not None else f"{number if number is not None else 0:03d} - STATION",
        "banking": banking,
        "bonus": bonus,
        "bike_stands": cap,
        "available_bike_stands": stands,
        "available_bikes": bikes,
        "status": status,
        "last_update": last_update,
    }
    s.update(extra)
    return s


def message(offset: int, ts: dt.datetime, value, key: str | None = "bruxelles", partition: int = 0) -> tuple:
    """One log record; ``value`` may be a list (serialized), str, bytes or None."""
    if isinstance(value, list):
        payload = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        payload = value.encode("utf-8")
    else:
        payload = value
    return (None if key is None else key.encode("utf-8"), payload, "station_status", partition, offset, ts, 0)


def log_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return spark.createDataFrame(records, LOG_SCHEMA)


def write_log(spark: SparkSession, records: list[tuple], path: str, mode: str = "append") -> None:
    log_df(spark, records).coalesce(1).write.mode(mode).parquet(path)
