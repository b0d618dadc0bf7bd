"""A log of readings that stores changes only, and the way back to every reading.

A feed that is polled every few seconds repeats most stations unchanged. Here
the ten fields of a station are stored once for as long as they stay the same,
with the places in the log where they were seen. Each hour begins with a key
frame of every station, so any hour can be restored from its own rows, and a
rewritten day touches no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.order import window_start
from dockflow.schemas import READING_FIELDS, READING_POSITION

FIELDS = READING_FIELDS.names
STATION = ["contract_name", "number"]
#: A frame lists at most this many readings; the next one begins a new frame with the same values.
FRAME_READINGS = 4096


def change_log(readings: DataFrame, frame_readings: int = FRAME_READINGS) -> DataFrame:
    """Frames: the ten fields, ``hour``, ``stretch`` and ``seen``, the log positions that carry these values.

    ``stretch`` numbers the runs of equal readings of a station within the
    hour, in the order of message time and log position. Null equals null, also
    in the station's own fields, so elements that are not objects are kept too.
    """
    in_order = Window.partitionBy(*STATION, "hour").orderBy(*READING_POSITION)
    values = F.struct(*FIELDS)
    changed = F.when(values.eqNullSafe(F.lag(values).over(in_order)), 0).otherwise(1)
    marked = readings.select(*READING_POSITION, *FIELDS, window_start("timestamp", 3600).alias("hour")).select(
        "*", changed.alias("_changed"), F.row_number().over(in_order).alias("_row"))
    placed = marked.withColumn("stretch", F.sum("_changed").over(in_order)).withColumn(
        "_frame", F.floor(F.col("_row") / frame_readings))
    frames = placed.groupBy(*FIELDS, "hour", "stretch", "_frame").agg(
        F.sort_array(F.collect_list(F.struct(*READING_POSITION))).alias("seen"))
    return frames.drop("_frame")


def restored_readings(frames: DataFrame) -> DataFrame:
    """Every reading that went into the frames, repeated and late ones included."""
    return frames.select(F.explode("seen").alias("_at"), *FIELDS).select("_at.*", *FIELDS)


def stretches(frames: DataFrame) -> DataFrame:
    """One row per run of equal readings of a station, however many hours it lasts.

    Only the first and last values of each hour decide which runs go on from
    one hour to the next, so a station is never brought together reading by
    reading.
    """
    parts = frames.groupBy(*FIELDS, "hour", "stretch").agg(
        F.min(F.get("seen", F.lit(0))).alias("first"),
        F.max(F.element_at("seen", -1)["timestamp"]).alias("last_seen"),
        F.sum(F.size("seen")).alias("readings"))
    values = F.struct(*FIELDS)
    hours = parts.groupBy(*STATION, "hour").agg(
        F.min("first").alias("first"), F.min_by(values, "first").alias("opening"),
        F.max("first").alias("latest"), F.max_by(values, "first").alias("closing"))
    by_hour = Window.partitionBy(*STATION).orderBy("hour")
    linked = hours.withColumn("goes_on", F.col("opening").eqNullSafe(F.lag("closing").over(by_hour)))
    # An hour that is all one run going on from before leaves the start of that run as it was.
    own = F.when(~F.col("goes_on") | (F.col("first") != F.col("latest")), F.col("latest"))
    starts = linked.withColumn("_start", F.last(own, ignorenulls=True).over(by_hour)).withColumn(
        "start", F.lag("_start").over(by_hour)).where("goes_on").select("first", "start")
    whole = parts.join(starts, "first", "left").groupBy(*FIELDS, F.coalesce("start", "first").alias("_at")).agg(
        F.max("last_seen").alias("last_seen"), F.sum("readings").alias("readings"))
    return whole.select("_at.*", *FIELDS, "last_seen", "readings")
