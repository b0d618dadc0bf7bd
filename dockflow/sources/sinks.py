"""Writers: partitioned Parquet tables, a JDBC fact table, the database schema.

Parquet has no transactions here, so jobs keep reruns safe by replacing only
the partitions they own (dynamic partition overwrite): a rerun of a day
replaces that day and leaves every other partition untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dockflow.schemas import FACTS_SCHEMA, STATIONS_SCHEMA


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions present in ``df``; leave the others as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_day(df: DataFrame, path: str, column: str, day: dt.date) -> None:
    """Replace the partition of one day by ``df``, also when that is empty; leave the others as they are."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}")


def kafka_publish_options(servers: str, topic: str) -> dict[str, str]:
    """Options of Spark's Kafka sink: a message counts as sent once the leader of its partition has it."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "1"}


def kafka_publish(documents: DataFrame, servers: str, topic: str, payload: str = "payload") -> None:
    """Send each document to a topic as one unkeyed UTF-8 message."""
    messages = documents.select(documents[payload].cast("string").alias("value"))
    messages.write.format("kafka").options(**kafka_publish_options(servers, topic)).save()


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def jdbc_append_sink(
    df: DataFrame, url: str, table: str = "bikes", properties: Mapping[str, str] | None = None
) -> None:
    """Append rows to a database table; the database assigns ids and checks keys.

    Pass the driver class and credentials in ``properties``; nothing is
    assumed about the server.
    """
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database, ``stations`` and ``bikes`` unless they exist.

    ``bikes`` is partitioned by ``ingest_day`` so a daily run can replace its
    own day. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`stations` ({_ddl(STATIONS_SCHEMA)}) "
        f"USING parquet LOCATION '{location}/stations'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`bikes` ({_ddl(FACTS_SCHEMA)}, `ingest_day` date) "
        f"USING parquet PARTITIONED BY (ingest_day) LOCATION '{location}/bikes'"
    )
    return [f"{database}.stations", f"{database}.bikes"]


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"{table} has no location")
