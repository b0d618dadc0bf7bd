"""Newest readings: per station and window, per station, per name.

All of these are aggregations with ``max_by`` over the ``newest_order``
struct. Spark runs them as a partial aggregate before the shuffle and a final
one after it, so a station that holds a large share of the log is reduced on
the map side instead of landing whole in one task (a window with
``row_number`` would shuffle and sort every reading of the group).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.order import newest_order, window_start
from dockflow.schemas import NEWEST_ORDER


def _newest_whole_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], extra_keys=()) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy(*keys, *extra_keys).agg(F.max_by(payload, newest_order(order)).alias("_newest"))
    return grouped.select(*extra_keys, "_newest.*")


def latest_per_window(
    readings: DataFrame,
    keys: Sequence[str] = ("contract_name", "number"),
    seconds: int = 10,
    order: Sequence[str] = NEWEST_ORDER,
) -> DataFrame:
    """The whole newest reading per station and tumbling window of message time.

    Output: ``window_start`` then the reading's own columns. Values always come
    from one reading; a group whose ``last_update`` is all null still gives a row.
    """
    with_window = readings.withColumn("window_start", window_start("timestamp", seconds))
    cols = [c for c in readings.columns]
    payload = F.struct(*[F.col(c) for c in cols])
    grouped = with_window.groupBy(*keys, "window_start").agg(
        F.max_by(payload, newest_order(order)).alias("_newest")
    )
    return grouped.select("window_start", "_newest.*")


def current_by_station(
    readings: DataFrame,
    keys: Sequence[str] = ("contract_name", "number"),
    order: Sequence[str] = NEWEST_ORDER,
) -> DataFrame:
    """The one newest whole reading of every station (keys non-null)."""
    known = readings
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    lead = list(keys)
    rest = [c for c in readings.columns if c not in lead]
    newest = _newest_whole_row(known.select(*lead, *rest), keys, order)
    return newest


def current_by_name(
    readings: DataFrame,
    keys: Sequence[str] = ("contract_name", "name"),
    columns: Sequence[str] | None = None,
    order: Sequence[str] = NEWEST_ORDER,
) -> DataFrame:
    """Per key, each column's newest non-null value, chosen column by column.

    One row can mix readings: bikes 4 followed by a newer reading without
    bikes gives 4. A column is null only when it is null in every reading.
    """
    known = readings
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    if columns is None:
        skip = set(keys) | {"partition", "offset", "pos"}
        columns = [c for c in readings.columns if c not in skip]
    ordered = known.select(*keys, *columns, newest_order(order).alias("_order"))
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in columns]
    return ordered.groupBy(*keys).agg(*aggs)


def sort_by_name_recency(readings: DataFrame) -> DataFrame:
    """Order by name ascending (code points, nulls last), then newest update first."""
    return readings.orderBy(F.asc_nulls_last("name"), F.desc_nulls_last("last_update"))


def distinct_station_reports(readings: DataFrame) -> DataFrame:
    """One row per station report (contract_name, number, last_update).

    ``first_seen`` is the first message time carrying the report and
    ``times_seen`` how many readings repeat it; the values come from the
    earliest of those readings.
    """
    known = readings.where(
        F.col("contract_name").isNotNull() & F.col("number").isNotNull() & F.col("last_update").isNotNull()
    )
    values = ["name", "bike_stands", "available_bike_stands", "available_bikes", "status"]
    earliest = F.struct("timestamp", "partition", "offset", "pos")
    grouped = known.groupBy("contract_name", "number", "last_update").agg(
        F.min("timestamp").alias("first_seen"),
        F.count(F.lit(1)).alias("times_seen"),
        F.min_by(F.struct(*values), earliest).alias("_first"),
    )
    return grouped.select("contract_name", "number", "last_update", "first_seen", "times_seen", "_first.*")


def newest_row_frame(pdf: pd.DataFrame, order: Sequence[str] = NEWEST_ORDER) -> pd.DataFrame:
    """Frame function: the one newest row of a group (null lowest in every column)."""
    if len(pdf) <= 1:
        return pdf
    ranked = pdf.sort_values(list(order), ascending=True, na_position="first", kind="mergesort")
    return ranked.iloc[[-1]]


def ship_by_value(fn) -> None:
    """Send this package's frame functions to Python workers by value.

    Workers then need pandas but not this package on their path.
    """
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)


def grouped_map_per_window(
    readings: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame] = newest_row_frame,
    schema: T.StructType | str | None = None,
    keys: Sequence[str] = ("contract_name", "number"),
    seconds: int = 10,
    slice_seconds: int = 3600,
) -> DataFrame:
    """Apply a pandas frame function to each station and tumbling window.

    The extension point for per-group logic that built-in aggregates cannot
    express. ``fn`` sees the rows of one station and one window. Spark ships
    one Arrow group per station and time slice (an hour by default, a whole
    number of windows), and the windows of a slice are handed to ``fn`` one by
    one inside the Python worker; this keeps Spark's per-group overhead off
    every small window while a group stays bounded by the slice length. The
    window is not an output column.
    """
    if slice_seconds % seconds:
        raise ValueError("slice_seconds must be a whole number of windows")
    out_schema = schema if schema is not None else readings.schema
    cols = readings.columns
    sliced = readings.withColumn("_window", window_start("timestamp", seconds)).withColumn(
        "_slice", window_start("timestamp", slice_seconds)
    )
    ship_by_value(fn)

    def per_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf[cols]  # chosen once: choosing columns costs far more than cutting out a window
        parts = [fn(window) for _, window in rows.groupby(pdf["_window"], sort=False)]
        return pd.concat(parts, ignore_index=True) if parts else rows.iloc[0:0]

    return sliced.groupBy(*keys, "_slice").applyInPandas(per_slice, out_schema)
