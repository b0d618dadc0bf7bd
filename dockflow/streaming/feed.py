"""Feed documents from a folder: each file is read once, whatever its name and the age of what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.streaming.live import stream_trigger

DOCUMENT = "name string, content binary"
RECEIVED = f"{DOCUMENT}, start string"


def feed_folder_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the documents in the Parquet files of ``folder``.

    Spark otherwise passes over files that are a week older than the newest
    one it has read, such as those copied with their old times.
    """
    reader = spark.readStream.schema(DOCUMENT).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def receive_documents(documents: DataFrame, path: str, checkpoint: str, start: str, every: str = "10 seconds",
                      available_now: bool = False) -> StreamingQuery:
    """Store each document once in ``path``, unchanged, with the label of the start that received it.

    ``checkpoint`` holds which files were read, and the sink's own log which
    batches were stored, so neither a stop nor a failure repeats a document.
    """
    writer = documents.withColumn("start", F.lit(start)).writeStream.format("parquet").option("path", path)
    return stream_trigger(writer.option("checkpointLocation", checkpoint), every, available_now).start()


def received_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored in ``path`` so far."""
    return spark.read.schema(RECEIVED).parquet(path)
