"""The live snapshot: newest Brussels reading per station and 10-second window.

Each micro-batch picks the newest reading of every station and window among
the batch's own rows and replaces the whole snapshot folder with them. This
keeps the feed's semantics on purpose: a window split over two micro-batches
is emitted twice, late rows are never dropped, and a station missing from the
last batch disappears from the snapshot. For windows merged across batches
and closed by a watermark, see :mod:`dockflow.streaming.windowed`.

A Parquet folder overwrite is not atomic; readers use :func:`snapshot_scan`,
which retries until it sees one complete set of files.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockflow.operators.filters import filter_contract_eq, may_mention
from dockflow.operators.latest import latest_per_window
from dockflow.operators.parse import parse_readings
from dockflow.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from dockflow.session import shared_dir

log = logging.getLogger(__name__)

BatchCallback = Callable[[int, int], None]


def stream_trigger(writer: DataStreamWriter, every: str = "10 seconds", available_now: bool = False) -> DataStreamWriter:
    """A micro-batch every ``every`` until stopped, or one pass over what is available."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every)


def live_readings(log_stream: DataFrame, city: str = "bruxelles") -> DataFrame:
    """Readings of one city from a log stream, with the ten-field schema; messages without its name are not parsed."""
    return filter_contract_eq(parse_readings(log_stream.where(may_mention("value", city))), city)


def snapshot_rows(readings: DataFrame, seconds: int = 10) -> DataFrame:
    """The newest reading per station and window of one batch, as snapshot columns."""
    return latest_per_window(readings, ("contract_name", "number"), seconds).select(*SNAPSHOT_COLUMNS)


def overwrite_snapshot_batch(
    snapshot_path: str,
    seconds: int = 10,
    counts_path: str | None = None,
    on_batch: BatchCallback | None = None,
    city: str = "bruxelles",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the snapshot with each batch's rows.

    The batch holds raw log records; they are parsed, filtered to ``city``
    and reduced to the newest reading per station and window.

    The number of rows written is observed during the write itself (no
    second pass), logged, passed to ``on_batch`` and, with ``counts_path``,
    stored in a small Parquet table of ``(rows, batch_id)`` partitioned by batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"snapshot_rows_{batch_id}")
        readings = live_readings(batch, city)
        rows = snapshot_rows(readings, seconds).observe(obs, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("overwrite").parquet(snapshot_path)
        n = int(obs.get.get("rows", 0))
        log.info("live snapshot batch %s: %s rows", batch_id, n)
        if counts_path is not None:
            # One folder per batch, replaced on a retry, so a batch is never counted twice.
            spark = batch.sparkSession
            spark.createDataFrame([(n,)], "rows long").write.mode("overwrite").parquet(
                f"{counts_path}/batch_id={int(batch_id)}"
            )
        if on_batch is not None:
            on_batch(int(batch_id), n)

    return write


def live_snapshot_stream(
    log_stream: DataFrame,
    snapshot_path: str,
    checkpoint: str,
    city: str = "bruxelles",
    seconds: int = 10,
    every: str = "10 seconds",
    available_now: bool = False,
    counts_path: str | None = None,
    on_batch: BatchCallback | None = None,
) -> StreamingQuery:
    """Start the live snapshot job; the checkpoint makes a restart resume where it stopped."""
    writer = (
        log_stream.writeStream.foreachBatch(
            overwrite_snapshot_batch(snapshot_path, seconds, counts_path, on_batch, city)
        )
        .option("checkpointLocation", checkpoint)
    )
    return stream_trigger(writer, every, available_now).start()


def _marker_present(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path.rstrip("/") + "/_SUCCESS").count()
        return True
    except (PySparkException, Py4JJavaError):
        return False


def snapshot_scan(spark: SparkSession, path: str, attempts: int = 30, wait_seconds: float = 1.0) -> DataFrame:
    """Read every data file of the snapshot folder as one complete set.

    The folder is read only when its commit marker is present; the rows are
    checkpointed and the file list is compared before and after, so a
    replacement that starts or ends during the read makes the scan retry
    instead of returning a partial or mixed set.
    """
    shared_dir(spark)
    last_error: Exception | None = None
    for _ in range(max(1, attempts)):
        try:
            if _marker_present(spark, path):
                df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
                files = sorted(df.inputFiles())
                copy = df.checkpoint()
                again = sorted(spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).inputFiles())
                if again == files and _marker_present(spark, path):
                    return copy.select(*SNAPSHOT_COLUMNS)
        except (PySparkException, Py4JJavaError) as err:
            last_error = err
        time.sleep(wait_seconds)
    raise TimeoutError(f"no complete snapshot in {path}") from last_error
