"""Station cards for every listed name, from the whole log or from the live snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.latest import current_by_name
from dockflow.operators.lookup import station_lookup
from dockflow.operators.parse import parse_readings
from dockflow.session import read_table, table_path
from dockflow.sources.catalog import station_list_scan
from dockflow.sources.log import read_log

CARD_VALUES = ["available_bikes", "available_bike_stands", "status", "banking", "bonus"]


def station_cards(readings: DataFrame, lists: DataFrame) -> DataFrame:
    """Cards for every (city, name) of the name lists against the current view per (city, name)."""
    current = current_by_name(readings.where(F.col("name").isNotNull()), ("contract_name", "name"), CARD_VALUES)
    return station_lookup(current, station_list_scan(lists), city_col="contract_name")


def station_card_job(spark: SparkSession, root: str) -> DataFrame:
    """Cards for every listed station name: bikes, free docks and open, banking and bonus flags."""
    readings = parse_readings(read_log(spark, table_path(root, "snapshot_log")))
    return station_cards(readings, read_table(spark, root, "station_lists"))
