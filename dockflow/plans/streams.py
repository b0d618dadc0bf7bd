"""Streaming jobs run over a folder of tables, one pass each (``availableNow``).

In production the same functions run with a 10-second processing-time
trigger against a growing file log or a Kafka topic. Here each job streams
the whole ``snapshot_log`` table as it stands, waits for the pass to finish
and returns what the job wrote. Outputs and checkpoints live in a new folder
below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions.order import newest_order
from dockflow.operators.lookup import station_lookup
from dockflow.plans.log_jobs import archive_log
from dockflow.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from dockflow.session import read_table, run_dir, table_path
from dockflow.sources.catalog import station_list_scan
from dockflow.sources.log import log_stream_source as _log_stream
from dockflow.sources.log import read_log
from dockflow.streaming import feed, versions, windowed
from dockflow.streaming.live import live_readings, live_snapshot_stream, snapshot_scan as _snapshot_scan


def finish(query: StreamingQuery) -> None:
    """Wait for a one-pass query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def build_snapshot(spark: SparkSession, log_path: str, out: str, max_files: int | None = None) -> str:
    """Run the live snapshot job over a log until it has read everything; return the folder."""
    stream = _log_stream(spark, log_path, max_files_per_trigger=max_files)
    q = live_snapshot_stream(stream, f"{out}/snapshot", f"{out}/checkpoint", available_now=True,
                             counts_path=f"{out}/batch_counts")
    finish(q)
    return f"{out}/snapshot"


def log_stream_source(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the log delivered once by the stream, as written by a file sink."""
    out = run_dir(spark, "log_stream")
    q = (
        _log_stream(spark, table_path(root, "snapshot_log"))
        .writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(q)
    return spark.read.parquet(f"{out}/records")


def live_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log into the live snapshot folder (newest Brussels reading per station and window) and read it."""
    folder = build_snapshot(spark, table_path(root, "snapshot_log"), run_dir(spark, "live_snapshot"))
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(folder).select(*SNAPSHOT_COLUMNS)


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Build the live snapshot, then read back every part file of the folder as one complete set."""
    folder = build_snapshot(spark, table_path(root, "snapshot_log"), run_dir(spark, "snapshot_scan"))
    return _snapshot_scan(spark, folder)


def stream_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per micro-batch when the live job replays the archived log a few files at a time."""
    out = run_dir(spark, "batch_counts")
    archive_log(read_log(spark, table_path(root, "snapshot_log")), f"{out}/log")
    build_snapshot(spark, f"{out}/log", out, max_files=8)
    return spark.read.parquet(f"{out}/batch_counts").select("batch_id", "rows")


def snapshot_cards(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Cards from a snapshot: per name, each value's newest non-null by (last_update, timestamp)."""
    named = snapshot.where(F.col("name").isNotNull())
    order = newest_order(["last_update", "timestamp"])
    values = ["available_bikes", "available_bike_stands", "status", "banking", "bonus"]
    current = named.groupBy("name").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in values]
    )
    return station_lookup(current, requests, city_col=None)


def station_card_from_snapshot(spark: SparkSession, root: str, city: str = "bruxelles") -> DataFrame:
    """Cards for the listed names of one city, computed from the live snapshot folder."""
    folder = build_snapshot(spark, table_path(root, "snapshot_log"), run_dir(spark, "snapshot_cards"))
    snapshot = _snapshot_scan(spark, folder)
    requests = station_list_scan(read_table(spark, root, "station_lists")).where(F.col("city") == city)
    return snapshot_cards(snapshot, requests)


def live_state_stream_job(spark: SparkSession, root: str, city: str = "bruxelles") -> DataFrame:
    """The per-name current view of one city kept by a stateful stream, as written after the log is read."""
    out = run_dir(spark, "live_state")
    readings = live_readings(_log_stream(spark, table_path(root, "snapshot_log")), city)
    finish(windowed.current_view_to_parquet(readings, f"{out}/view", f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/view").select(*windowed.VIEW_COLUMNS)


def windowed_latest_stream_job(spark: SparkSession, root: str, city: str = "bruxelles") -> DataFrame:
    """Newest reading per station and closed 10-second window from the stateful stream (append mode)."""
    out = run_dir(spark, "windowed_latest")
    readings = live_readings(_log_stream(spark, table_path(root, "snapshot_log")), city)
    finish(windowed.windowed_latest_to_parquet(readings, f"{out}/windows", f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/windows").select(*windowed.WINDOWED_COLUMNS)


def windowed_latest_update_mode(spark: SparkSession, root: str, city: str = "bruxelles") -> DataFrame:
    """The stateful per-window stream in update mode; the last emission of each window."""
    out = run_dir(spark, "windowed_updates")
    readings = live_readings(_log_stream(spark, table_path(root, "snapshot_log")), city)
    finish(windowed.windowed_latest_updates(readings, f"{out}/emitted", f"{out}/checkpoint", available_now=True))
    return windowed.last_emissions(spark.read.parquet(f"{out}/emitted")).select(*windowed.WINDOWED_COLUMNS)


def live_snapshot_caught_up(spark: SparkSession, log_path: str, out: str, every: str = "10 seconds") -> str:
    """Run the live job on its processing-time trigger until it has caught up, then stop it."""
    stream = _log_stream(spark, log_path)
    q = live_snapshot_stream(stream, f"{out}/snapshot", f"{out}/checkpoint", every=every,
                             counts_path=f"{out}/batch_counts")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    err = q.exception()
    if err is not None:
        raise err
    return f"{out}/snapshot"


def stream_trigger(spark: SparkSession, root: str) -> DataFrame:
    """The live snapshot produced by the 10-second trigger once it has caught up with the log."""
    folder = live_snapshot_caught_up(spark, table_path(root, "snapshot_log"), run_dir(spark, "stream_trigger"))
    return _snapshot_scan(spark, folder)


def resume_live_snapshot(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    """Start (or resume from the checkpoint in ``out``) the live job over what has arrived."""
    finish(live_snapshot_stream(_log_stream(spark, log_path), f"{out}/snapshot", f"{out}/checkpoint",
                                available_now=True, counts_path=f"{out}/batch_counts"))
    return _snapshot_scan(spark, f"{out}/snapshot")


def publish_versions(spark: SparkSession, log_path: str, out: str) -> str:
    """Start (or resume from the checkpoint in ``out``) the versioned snapshot over what has arrived; its folder."""
    finish(versions.snapshot_version_stream(_log_stream(spark, log_path), f"{out}/snapshot", f"{out}/checkpoint",
                                            available_now=True))
    return f"{out}/snapshot"


def live_snapshot_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """The live snapshot of each day of the log, published in whole versions and read back."""
    out = run_dir(spark, "snapshot_versions")
    return versions.all_versions(spark, publish_versions(spark, table_path(root, "snapshot_log"), out))


def resume_feed(spark: SparkSession, folder: str, out: str, start: str) -> DataFrame:
    """Start (or resume from the checkpoint in ``out``) taking documents from a folder; all received so far."""
    finish(feed.receive_documents(feed.feed_folder_source(spark, folder), f"{out}/received", f"{out}/checkpoint",
                                  start, available_now=True))
    return feed.received_documents(spark, f"{out}/received")
