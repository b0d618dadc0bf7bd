"""Log messages to typed station readings.

Parsing keeps the feed's two steps: first the message becomes the JSON texts
of its array elements, then each element is read with a fixed schema. With a
single ``array<struct>`` read, one non-object element would null the whole
snapshot; in two steps it only yields an empty reading.

Parsing is parallel across messages. One message is one row, so one snapshot
is parsed by one task, which is fine for feed-sized documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.payload import decoded_text, exact_array_elements, fast_array_elements, json_field, json_fields
from dockflow.functions.timeparts import epoch_ms_to_timestamp
from dockflow.schemas import READING_FIELDS


def parse_json_array(df: DataFrame, col: str = "text", out: str = "elements") -> DataFrame:
    """Add ``out``: JSON texts of the top-level array elements, null unless an array.

    The split runs in two projections: the fast split is computed once and
    then serves both as the check for elements that need the exact split and
    as the result. Spark keeps such projections apart rather than repeat an
    expensive expression, so every message is read by the JSON parser once.
    """
    rest = [c for c in df.columns if c != out]
    fast = df.select(*rest, fast_array_elements(col).alias("_fast"))
    return fast.select(*rest, exact_array_elements(col, "_fast").alias(out))


def log_elements(log: DataFrame, carry: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Elements of every usable message: timestamp, partition, offset, pos, element.

    Parsing runs one task per split of the log. For a log in few splits (one
    file, a small micro-batch), ``partitions`` deals the messages to so many
    tasks first, at the cost of shuffling their payloads.

    The explode keeps empty messages as one null row and drops it after the
    generator. A plain ``posexplode`` would let the optimizer infer a
    non-empty-array filter and push it, with the whole JSON split inlined,
    below the projection, so every message would be split twice.
    """
    keep = ["timestamp", "partition", "offset", *[c for c in carry if c not in ("timestamp", "partition", "offset")]]
    source = log.select(*keep, "value")
    if partitions:
        source = source.repartition(partitions)
    text = source.select(*keep, decoded_text("value").alias("_text"))
    split = parse_json_array(text, "_text", "elements")
    exploded = split.select(*keep, F.posexplode_outer("elements").alias("pos", "element"))
    return exploded.where(F.col("pos").isNotNull())


def parse_station_json(df: DataFrame, col: str = "element", schema: T.StructType = READING_FIELDS) -> DataFrame:
    """Replace ``col`` by the fields of ``schema`` read from its JSON text.

    A field that is absent, null or of the wrong JSON type (a string for an
    integer) is null; other fields are ignored; a non-object gives all nulls.
    ``last_update`` (epoch ms) becomes an exact timestamp.
    """
    rest = [c for c in df.columns if c != col]
    parsed = df.select(*rest, json_fields(col, schema).alias("_reading"))
    return flatten_reading(parsed, "_reading", schema)


def flatten_reading(df: DataFrame, col: str, schema: T.StructType = READING_FIELDS) -> DataFrame:
    """Lift the fields that ``json_fields`` read to columns beside the others.

    ``last_update`` arrives in epoch milliseconds and leaves as a timestamp,
    null if it is outside a timestamp's range.
    """
    rest = [c for c in df.columns if c != col]
    fields = []
    for f in schema.fields:
        c = json_field(col, f)
        if f.name == "last_update":
            c = epoch_ms_to_timestamp(c)
        fields.append(c.alias(f.name))
    return df.select(*rest, *fields)


def parse_readings(
    log: DataFrame, schema: T.StructType = READING_FIELDS, carry: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Typed readings of a log: one row per array element of every usable message.

    Columns: timestamp, partition, offset, pos, the fields of ``schema`` and
    any ``carry`` columns of the log (such as ``key``) at the end. See
    :func:`log_elements` for ``partitions``.
    """
    elements = log_elements(log, carry, partitions)
    readings = parse_station_json(elements, "element", schema)
    head = ["timestamp", "partition", "offset", "pos"]
    tail = [c for c in carry if c not in head]
    return readings.select(*head, *[f.name for f in schema.fields], *tail)
