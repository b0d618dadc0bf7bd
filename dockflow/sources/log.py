"""The snapshot log: a Kafka topic, or a Parquet file log with the same columns.

A file log is the Kafka record columns plus ``ingest_day`` (the UTC date of
``timestamp``) as a partition column, so a day scan reads only the folders of
the days it overlaps. Both shapes can be read in batch or as a stream.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.schemas import LOG_COLUMNS, LOG_SCHEMA


def day_bounds(day: str | dt.date, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """UTC instants of local midnight of ``day`` and of the next day, ``[start, end)``.

    A local day lasts 23, 24 or 25 hours around clock changes.
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    zone = ZoneInfo(tz)
    start = dt.datetime.combine(d, dt.time(0), tzinfo=zone).astimezone(dt.timezone.utc)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(0), tzinfo=zone).astimezone(dt.timezone.utc)
    return start, end


def _ts_literal(instant: dt.datetime) -> Column:
    micros = int((instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def time_range(start: dt.datetime, end: dt.datetime, col: str = "timestamp") -> Column:
    """``start <= col < end`` on instants; folded to literals so Parquet can skip row groups."""
    return (F.col(col) >= _ts_literal(start)) & (F.col(col) < _ts_literal(end))


def log_day_scan(log: DataFrame, day: str | dt.date, tz: str = "UTC") -> DataFrame:
    """The messages of one calendar day in ``tz``, bounded by message time only.

    Repeated messages, null values and unusable JSON are kept. On a file log
    partitioned by ``ingest_day`` the matching UTC days are pruned first.
    """
    start, end = day_bounds(day, tz)
    cond = time_range(start, end)
    if "ingest_day" in log.columns:
        last = (end - dt.timedelta(microseconds=1)).date()
        cond = cond & F.col("ingest_day").between(F.lit(start.date()), F.lit(last))
    return log.where(cond)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a Parquet log (file or folder), record columns first."""
    df = spark.read.parquet(path)
    extra = [c for c in df.columns if c not in LOG_COLUMNS]
    return df.select(*LOG_COLUMNS, *extra)


def kafka_options(
    servers: str,
    topic: str,
    starting: str | None = None,
    fail_on_data_loss: bool = False,
    start_ms: int | None = None,
    end_ms: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    ``start_ms``/``end_ms`` bound a batch read by record time; the start
    strategy ``latest`` keeps a start after the last record from failing.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
    }
    if starting is not None:
        opts["startingOffsets"] = starting
    if start_ms is not None:
        opts["startingTimestamp"] = str(int(start_ms))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    if end_ms is not None:
        opts["endingTimestamp"] = str(int(end_ms))
    if min_partitions is not None:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def kafka_day_scan(
    spark: SparkSession,
    servers: str,
    topic: str,
    day: str | dt.date,
    tz: str = "UTC",
    min_partitions: int | None = None,
) -> DataFrame:
    """A day of a Kafka topic: the bounds become timestamp options, not a filter.

    The day's offset ranges are split into at least ``min_partitions`` read
    tasks (default: the session's parallelism), so a topic with one partition
    is still read by many tasks instead of one task and a shuffle.
    """
    start, end = day_bounds(day, tz)
    if min_partitions is None:
        min_partitions = spark.sparkContext.defaultParallelism
    opts = kafka_options(
        servers, topic, start_ms=int(start.timestamp() * 1000), end_ms=int(end.timestamp() * 1000),
        min_partitions=min_partitions,
    )
    df = spark.read.format("kafka").options(**opts).load().select(*LOG_COLUMNS)
    return df.where(time_range(start, end))


def _stream_path(path: str) -> str:
    """A single Parquet file is read through a glob that matches only it.

    Spark's file stream source takes a folder or a glob; a plain file path
    would be used as the partition base and rejected.
    """
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        head, dot, tail = path.rpartition(".")
        return f"{head}[{dot}]{tail}"
    return path


def _first_start(spark: SparkSession, path: str | None) -> Column:
    """The time that the first start of a query stored in ``path``; this start stores it if none has."""
    if path is None:
        raise ValueError("a stream that starts at 'latest' needs start_path, to resume from the same moment")
    now = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
    spark.createDataFrame([(now,)], "started bigint").write.mode("ignore").parquet(path)
    return F.timestamp_micros(F.lit(spark.read.schema("started bigint").parquet(path).first()[0]))


def log_stream_source(
    spark: SparkSession,
    path: str,
    starting: str | dt.datetime = "earliest",
    max_files_per_trigger: int | None = None,
    start_path: str | None = None,
) -> DataFrame:
    """Tail a Parquet file log as a stream with the declared record schema.

    ``starting='latest'`` (or an instant) delivers only messages of files
    written after that moment, filtered on the file's modification time,
    which Spark uses to skip older files. ``latest`` needs ``start_path``, a
    folder that belongs to the query's checkpoint: the first start stores its
    time there and every later one goes by it, so messages that arrive while
    the query is stopped are delivered. Files that are gone are skipped.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    df = reader.parquet(_stream_path(path))
    if starting != "earliest":
        since = _first_start(spark, start_path) if starting == "latest" else _ts_literal(starting.astimezone(dt.timezone.utc))
        df = df.where(F.col("_metadata.file_modification_time") > since)
    return df.select(*LOG_COLUMNS)


def kafka_stream_source(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
) -> DataFrame:
    """Tail a Kafka topic from ``starting``; lost offsets are skipped, not an error.

    ``min_partitions`` splits the offset ranges of a topic with few
    partitions, so JSON parsing of each micro-batch runs in that many tasks.
    """
    opts = kafka_options(
        servers, topic, starting=starting, fail_on_data_loss=fail_on_data_loss, min_partitions=min_partitions
    )
    return spark.readStream.format("kafka").options(**opts).load().select(*LOG_COLUMNS)
