"""The live snapshot in whole versions: a reader gets all of one version and nothing of another.

The rows of a version go to a folder of their own and are never changed. A
version exists once the list of versions names it; each micro-batch adds its
versions to the list as one file, after all their rows are stored. A write that
breaks off leaves rows that no version names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions.timeparts import utc_date
from dockflow.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from dockflow.streaming.live import live_readings, snapshot_rows, stream_trigger

VERSION = "version int, batch_id bigint, attempt string, day date"
ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA) + ", attempt string, day date"


def published_versions(spark: SparkSession, path: str) -> DataFrame:
    """The complete versions in ``path`` and where their rows are."""
    return spark.read.schema(VERSION).parquet(f"{path}/versions")


def publish_batch(path: str, city: str = "bruxelles", seconds: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes one version for each UTC day in a batch of log records.

    The oldest day comes first; a day without readings of ``city`` gives an
    empty version. A batch that is repeated after a failure is published once.
    ``seconds`` must divide a day, so that no window belongs to two versions.
    """
    if 86_400 % seconds:
        raise ValueError("seconds must divide a day")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.createDataFrame([], VERSION).write.mode("ignore").parquet(f"{path}/versions")
        known = published_versions(spark, path)
        latest, done = known.agg(F.max("version"), F.max("batch_id")).first()
        days = [] if done is not None and done >= batch_id else [
            r.day for r in batch.select(utc_date("timestamp").alias("day")).distinct().orderBy("day").collect()]
        if not days:
            return
        attempt = str(uuid.uuid4())
        rows = snapshot_rows(live_readings(batch, city), seconds).withColumn("day", utc_date("timestamp"))
        rows.write.partitionBy("day").parquet(f"{path}/rows/attempt={attempt}")
        versions = [(version, batch_id, attempt, day) for version, day in enumerate(days, (latest or 0) + 1)]
        spark.createDataFrame(versions, VERSION).coalesce(1).write.mode("append").parquet(f"{path}/versions")

    return publish


def snapshot_version_stream(log_stream: DataFrame, path: str, checkpoint: str, city: str = "bruxelles",
                            every: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Publish versions of the live snapshot in ``path``; a restart resumes from ``checkpoint``."""
    writer = log_stream.writeStream.foreachBatch(publish_batch(path, city)).option("checkpointLocation", checkpoint)
    return stream_trigger(writer, every, available_now).start()


def all_versions(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every complete version, each with its ``version``."""
    rows = spark.read.schema(ROWS).parquet(f"{path}/rows")
    return rows.join(published_versions(spark, path), ["attempt", "day"]).select("version", *SNAPSHOT_COLUMNS)


def current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete version; they stay readable when newer ones follow."""
    newest = published_versions(spark, path).orderBy(F.desc("version")).first()
    if newest is None:
        raise LookupError(f"no version of the snapshot in {path}")
    rows = spark.read.schema(ROWS).parquet(f"{path}/rows")
    return rows.where((F.col("attempt") == newest.attempt) & (F.col("day") == F.lit(newest.day))).select(*SNAPSHOT_COLUMNS)
