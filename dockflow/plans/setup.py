"""Schema setup: the database and its two tables, created only when missing.

The tables live in Spark's catalog with Parquet storage under a location the
caller names; no database server is involved. ``bikes`` is partitioned by
``ingest_day`` so a daily run replaces only its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans.catalog_load import STATION_COLUMNS
from dockflow.plans.daily import daily_rollup
from dockflow.operators.integrity import split_by_key
from dockflow.session import read_table, run_dir, table_path
from dockflow.sources.catalog import catalog_json_scan
from dockflow.sources.log import read_log
from dockflow.sources.sinks import ensure_tables, table_location


def schema_setup_job(spark: SparkSession, root: str, database: str = "dockflow") -> DataFrame:
    """Create the tables if missing, load the catalog and one day of facts; report row counts.

    Running it again leaves the tables in place and gives the same counts:
    the stations table is replaced and the day's fact partition overwritten.
    """
    location = run_dir(spark, "schema_setup")
    stations_table, bikes_table = ensure_tables(spark, database, location)
    files = read_table(spark, root, "catalog_files")
    accepted, _ = split_by_key(catalog_json_scan(files))
    accepted.select(*STATION_COLUMNS).write.mode("overwrite").insertInto(stations_table)
    log = read_log(spark, table_path(root, "snapshot_log"))
    bikes_path = table_location(spark, bikes_table)
    daily_rollup(log, catalog_json_scan(files), bikes_path, f"{bikes_path}_rejects", "2024-10-27")
    spark.catalog.recoverPartitions(bikes_table)
    counts = [
        spark.table(t).select(F.lit(t).alias("table"), F.count(F.lit(1)).alias("rows"))
        for t in (stations_table, bikes_table)
    ]
    return counts[0].unionByName(counts[1])
