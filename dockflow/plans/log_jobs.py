"""Jobs that write the file log: archiving a log by day, publishing fetched documents.

The file log is Parquet with the Kafka record columns plus ``ingest_day``,
the UTC date of ``timestamp``, as its partition column. A message lands in
the partition of its own timestamp, even when it was stored hours late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.payload import decoded_text
from dockflow.functions.timeparts import utc_date
from dockflow.schemas import LOG_COLUMNS, LOG_SCHEMA
from dockflow.session import run_dir, shared_dir, table_path
from dockflow.sources.log import log_day_scan, read_log
from dockflow.sources.sinks import append, overwrite_day, overwrite_partitions

FILE_LOG_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("ingest_day", T.DateType())])
FILE_LOG_COLUMNS = [f.name for f in FILE_LOG_SCHEMA.fields]


def with_ingest_day(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS, utc_date("timestamp").alias("ingest_day"))


def archive_log(log: DataFrame, path: str, day: str | dt.date | None = None) -> None:
    """Copy a log (or one UTC day of it) into a file log partitioned by ``ingest_day``.

    The days written are replaced, the others untouched, so a rerun never
    stores a message twice. A named day is replaced even if it is now empty.
    """
    if day is None:
        overwrite_partitions(with_ingest_day(log), path, ["ingest_day"])
    else:
        d = dt.date.fromisoformat(day) if isinstance(day, str) else day
        overwrite_day(with_ingest_day(log_day_scan(log, d, "UTC")), path, "ingest_day", d)


def read_file_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a file log; the declared schema also types the ``ingest_day`` folders."""
    return spark.read.schema(FILE_LOG_SCHEMA).parquet(path).select(*FILE_LOG_COLUMNS)


def _existing_top_offset(spark: SparkSession, path: str, topic: str, partition: int) -> int:
    try:
        existing = read_file_log(spark, path)
        top = existing.where((F.col("topic") == topic) & (F.col("partition") == partition)).agg(F.max("offset")).first()[0]
    except Exception as err:  # an absent log has no offsets yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        top = None
    return -1 if top is None else int(top)


def publish_documents(
    spark: SparkSession,
    documents: DataFrame,
    path: str,
    topic: str = "station_status",
    partition: int = 0,
    payload: str = "payload",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Append fetched documents to a file log as unkeyed UTF-8 messages.

    Offsets continue after the log's greatest offset for the topic and
    partition; they are unique but not consecutive (each Spark partition
    numbers its own rows). The documents are checkpointed with their
    sequence numbers first, so a retried task cannot renumber them.
    Returns the appended messages.
    """
    shared_dir(spark)
    start = _existing_top_offset(spark, path, topic, partition) + 1
    numbered = documents.select(
        F.col(payload).alias("_payload"), F.col(fetched_at).alias("_at"), F.monotonically_increasing_id().alias("_seq")
    ).checkpoint()
    messages = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("_payload").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(int(partition)).alias("partition"),
        (F.lit(start) + F.col("_seq")).alias("offset"),
        F.col("_at").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    append(with_ingest_day(messages), path, ["ingest_day"])
    written = read_file_log(spark, path)
    return written.where((F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= start))


def log_file_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole log by UTC ingest day and read the archive back."""
    out = run_dir(spark, "log_archive") + "/log"
    archive_log(read_log(spark, table_path(root, "snapshot_log")), out)
    return read_file_log(spark, out)


def log_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every non-null message's text again as a new document; return the new messages."""
    log = read_log(spark, table_path(root, "snapshot_log"))
    docs = log.where(F.col("value").isNotNull()).select(
        decoded_text("value").alias("payload"), F.col("timestamp").alias("fetched_at")
    )
    out = run_dir(spark, "log_publish") + "/log"
    published = publish_documents(spark, docs, out)
    return published.select("key", "value", "topic", "partition", "offset", "timestamp", "ingest_day")
