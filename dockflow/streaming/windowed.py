"""Stateful streaming views: windows closed by a watermark, and the per-name current view.

``windowed_latest`` keeps one state row per station and open window and
merges readings of a window across micro-batches. With a zero-delay watermark
on message time, a window is final once a message at or after its end has
been seen; in append mode it is emitted once, then, and rows arriving later
for it are dropped. In update mode every micro-batch re-emits the windows it
changed, which must never be sent to an overwrite sink.

``current_view`` keeps one state row per name forever and emits the whole
view each micro-batch (complete mode); its checkpoint makes it survive stops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions.order import newest_order
from dockflow.operators.latest import current_by_name
from dockflow.schemas import NEWEST_ORDER
from dockflow.streaming.live import stream_trigger

WINDOWED_COLUMNS = [
    "window_start", "window_end", "timestamp", "number", "contract_name", "name", "banking", "bonus",
    "bike_stands", "available_bike_stands", "available_bikes", "status", "last_update",
]
VIEW_COLUMNS = [
    "name", "contract_name", "number", "banking", "bonus", "bike_stands", "available_bike_stands",
    "available_bikes", "status", "last_update", "timestamp",
]


def stream_watermark(stream: DataFrame, delay: str = "0 seconds", col: str = "timestamp") -> DataFrame:
    return stream.withWatermark(col, delay)


def windowed_latest(
    readings: DataFrame,
    keys: Sequence[str] = ("contract_name", "number"),
    seconds: int = 10,
    delay: str = "0 seconds",
) -> DataFrame:
    """Newest whole reading per station and tumbling window, with watermark state."""
    marked = stream_watermark(readings, delay)
    payload = F.struct(*[F.col(c) for c in readings.columns])
    grouped = marked.groupBy(*keys, F.window("timestamp", f"{int(seconds)} seconds").alias("w")).agg(
        F.max_by(payload, newest_order(NEWEST_ORDER)).alias("_newest")
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "_newest.*"
    ).select(*WINDOWED_COLUMNS)


def windowed_latest_to_parquet(
    readings: DataFrame, path: str, checkpoint: str, every: str = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Append-mode run: each closed window written once to a Parquet folder."""
    writer = windowed_latest(readings).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    return stream_trigger(writer, every, available_now).start()


def windowed_latest_updates(
    readings: DataFrame, path: str, checkpoint: str, every: str = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Update-mode run: every emission is stored under its ``batch_id``.

    The newest state of a window is its emission with the greatest batch id;
    see :func:`last_emissions`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch, replaced on a retry, so emissions are never doubled.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")

    writer = windowed_latest(readings).writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    return stream_trigger(writer, every, available_now).start()


def last_emissions(emitted: DataFrame, keys: Sequence[str] = ("contract_name", "number", "window_start")) -> DataFrame:
    """The last emitted row per window key of an update-mode log of emissions."""
    cols = [c for c in emitted.columns if c != "batch_id"]
    payload = F.struct(*[F.col(c) for c in cols])
    return emitted.groupBy(*keys).agg(F.max_by(payload, F.col("batch_id")).alias("_r")).select("_r.*")


def current_view(readings: DataFrame) -> DataFrame:
    """Per name, each column's newest non-null value over everything seen so far."""
    named = readings.where(F.col("name").isNotNull())
    cols = [c for c in VIEW_COLUMNS if c not in ("name", "contract_name")]
    view = current_by_name(named, ("contract_name", "name"), cols)
    return view.select(*VIEW_COLUMNS)


def current_view_to_parquet(
    readings: DataFrame, path: str, checkpoint: str, every: str = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Complete-mode run: the whole view replaces ``path`` after each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = current_view(readings).writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    return stream_trigger(writer, every, available_now).start()
