"""Catalog load: city catalog files to one ``stations`` table keyed by (city, number).

Rows of a key that repeats or has a null part are rejected as a whole and
written to a reject table; the rest replace the stations table, so a rerun
gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators.catalog import fit_string_widths, with_feed_stations
from dockflow.operators.integrity import split_by_key
from dockflow.operators.parse import parse_readings
from dockflow.operators.validity import as_of, catalog_history
from dockflow.schemas import FEED_STATION_FIELDS, STATION_KEY, STATION_WIDTHS
from dockflow.session import read_table, run_dir, saved, table_path
from dockflow.sources.catalog import catalog_json_scan
from dockflow.sources.log import read_log
from dockflow.sources.sinks import replace_table

STATION_COLUMNS = ["city", "number", "name", "address", "latitude", "longitude"]


@dataclass
class CatalogLoad:
    stations_path: str
    rejects_path: str


def load_catalog(
    files: DataFrame, stations_path: str, rejects_path: str, cut_widths: bool = False
) -> CatalogLoad:
    """Scan catalog files, reject bad keys, replace the stations table.

    Keys are checked on the uncut values; with ``cut_widths`` the loaded
    strings are then cut to the row store's declared widths.
    """
    rows = saved(catalog_json_scan(files), "catalog-rows")
    accepted, rejected = split_by_key(rows, STATION_KEY)
    if cut_widths:
        accepted = fit_string_widths(accepted, STATION_WIDTHS)
    replace_table(rejected.select(*STATION_COLUMNS), rejects_path)
    replace_table(accepted.select(*STATION_COLUMNS), stations_path)
    return CatalogLoad(stations_path, rejects_path)


def _run(spark: SparkSession, root: str, cut_widths: bool, job: str) -> DataFrame:
    out = run_dir(spark, job)
    done = load_catalog(
        read_table(spark, root, "catalog_files"), f"{out}/stations", f"{out}/station_rejects", cut_widths
    )
    return spark.read.parquet(done.stations_path)


def catalog_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The loaded stations table, strings kept whole."""
    return _run(spark, root, False, "catalog_load")


def catalog_load_with_widths(spark: SparkSession, root: str) -> DataFrame:
    """The loaded stations table with strings cut to the declared widths."""
    return _run(spark, root, True, "catalog_load_widths")


def refresh_catalog(stations: DataFrame, log: DataFrame, files: DataFrame, path: str) -> None:
    """Write ``stations``, completed by those that the log names in a city of the catalog files, to ``path``."""
    completed = with_feed_stations(stations, parse_readings(log, FEED_STATION_FIELDS), files.select("city"))
    replace_table(completed, path)


def catalog_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The stations table completed from the live feed, so that facts of new stations are not rejected."""
    path = run_dir(spark, "catalog_refresh") + "/stations"
    refresh_catalog(catalog_load_job(spark, root), read_log(spark, table_path(root, "snapshot_log")),
                    read_table(spark, root, "catalog_files"), path)
    return spark.read.parquet(path)


def catalog_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored history of the stations table: every entry with the span in which it was valid."""
    return saved(catalog_history(read_table(spark, root, "catalog_deliveries")), "catalog-history")


def facts_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly fact of the history with its station's name and place as they were at that hour."""
    return as_of(read_table(spark, root, "bike_hours"), catalog_history_job(spark, root))
