"""Alerts for stations that stay without bikes, kept up to date by a stateful stream.

The state holds each station's distinct reports of the last days, so a report
that arrives late can still begin, split or end an outage. Whatever that
changes is written as a new version of the alert; nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dockflow.operators.latest import ship_by_value
from dockflow.streaming.live import stream_trigger

MINUTE = 60_000_000
#: How long reports stay in the state; older ones that arrive later are ignored. A station's clock may be 30 days
#: behind its message and another's an hour ahead, and messages may be stored up to 23 hours late.
KEPT = 31 * 24 * 60 * MINUTE

REPORT = ["last_update", "timestamp", "partition", "offset", "pos", "available_bikes"]
ALERT = ["empty_since", "alert_at", "refilled_at"]
VERSIONS = "contract_name string, number int, empty_since bigint, alert_at bigint, refilled_at bigint, version bigint"


def outages(updates: np.ndarray, bikes: np.ndarray, patience: int) -> list[tuple[int, int, int | None]]:
    """Start, alert and end of each run of reports without bikes that lasts for ``patience`` or longer.

    ``updates`` are the rising times of a station's reports. The end is the
    next report, None if there is none yet.
    """
    edges = np.flatnonzero(np.diff(bikes == 0, prepend=False, append=False))
    found = []
    for first, after in zip(edges[::2], edges[1::2]):
        late = first + np.searchsorted(updates[first:after], updates[first] + patience)
        if late < after:
            found.append((int(updates[first]), int(updates[late]), int(updates[after]) if after < len(updates) else None))
    return found


def _still_needed(reports: pd.DataFrame, alerts: list, oldest: int) -> pd.DataFrame:
    """Reports from ``oldest`` on, and of an outage that began before, its start and its alert."""
    updates, full = reports["last_update"].to_numpy(), reports["available_bikes"].to_numpy() > 0
    kept = updates >= oldest
    before = int(np.searchsorted(updates, oldest))
    if before and not full[before - 1]:
        start = int(np.flatnonzero(np.append(True, full[:before]))[-1])
        kept[start] = True
        kept |= np.isin(updates, [alert for since, alert, _ in alerts if since == updates[start]])
    return reports[kept]


def _watcher(patience: int, keep: int):
    def watch(station: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        reports, known, version = pd.DataFrame(columns=REPORT, dtype="int64"), {}, 0
        oldest = None
        if state.exists:
            held, told, version = state.get
            reports = pd.DataFrame(np.frombuffer(held, np.int64).reshape(-1, len(REPORT)), columns=REPORT)
            known = {row[0]: (row[0], row[1], None if row[2] < row[1] else row[2])
                     for row in np.frombuffer(told, np.int64).reshape(-1, len(ALERT)).tolist()}
            oldest = reports["last_update"].max() - keep
        for part in parts:
            new = part[REPORT].astype("int64")
            if oldest is not None:
                new = new[new["last_update"] >= oldest]
            # The earliest reading of a report counts.
            reports = pd.concat([reports, new]).sort_values(REPORT[:-1]).drop_duplicates("last_update")
        found = {a[0]: a for a in outages(reports["last_update"].to_numpy(), reports["available_bikes"].to_numpy(), patience)}
        changed = [a for since, a in found.items() if known.get(since) != a]
        changed += [(since, None, None) for since in known if since not in found]
        version += 1
        reports = _still_needed(reports, list(found.values()), reports["last_update"].max() - keep)
        lasting = [(s, a, -(2**63) if r is None else r) for s, a, r in found.values() if s >= reports["last_update"].min()]
        state.update((reports.to_numpy(np.int64).tobytes(), np.array(lasting, np.int64).tobytes(), version))
        if changed:
            rows = pd.DataFrame(changed, columns=ALERT).astype("Int64")
            yield rows.assign(contract_name=station[0], number=station[1], version=version)[
                ["contract_name", "number", *ALERT, "version"]]

    return watch


def empty_station_alerts(readings: DataFrame, path: str, checkpoint: str, minutes: int = 30, keep: int = KEPT,
                         every: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Write an alert for each station that reports no bikes for ``minutes`` or longer.

    ``readings`` is a stream of readings with known station, ``last_update``
    and ``available_bikes``. Each change of an alert is appended to ``path``
    once, also across restarts from ``checkpoint``; read the alerts with
    :func:`current_alerts`.
    """
    reports = readings.select(
        "contract_name", "number", F.unix_micros("last_update").alias("last_update"),
        F.unix_micros("timestamp").alias("timestamp"), "partition", "offset", "pos", "available_bikes")
    ship_by_value(outages)
    versions = reports.groupBy("contract_name", "number").applyInPandasWithState(
        _watcher(minutes * MINUTE, keep), VERSIONS, "reports binary, alerts binary, version bigint", "append",
        GroupStateTimeout.NoTimeout)
    writer = versions.writeStream.format("parquet").outputMode("append").option("path", path)
    return stream_trigger(writer.option("checkpointLocation", checkpoint), every, available_now).start()


def current_alerts(versions: DataFrame) -> DataFrame:
    """The newest version of each alert, without those that a late report took back."""
    newest = versions.groupBy("contract_name", "number", "empty_since").agg(
        F.max_by(F.struct("alert_at", "refilled_at"), "version").alias("_alert"))
    return newest.where("_alert.alert_at is not null").select(
        "contract_name", "number", F.timestamp_micros("empty_since").alias("empty_since"),
        F.timestamp_micros("_alert.alert_at").alias("alert_at"), F.timestamp_micros("_alert.refilled_at").alias("refilled_at"))
