"""Streaming jobs over a hand-made file log (all rows made up).

Each arrival of messages is one Parquet file; one ``availableNow`` run reads
what has arrived, like one micro-batch of the running job.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from dockflow.plans.streams import finish
from dockflow.schemas import LOG_SCHEMA
from dockflow.sources.log import log_stream_source
from dockflow.streaming import windowed
from dockflow.streaming.live import live_readings, live_snapshot_stream, snapshot_scan
from helpers import at, message, ms, station, write_log


def _run_live(spark, log_path, out, counts):
    stream = log_stream_source(spark, log_path)
    q = live_snapshot_stream(stream, out + "/snapshot", out + "/ckpt", available_now=True,
                             on_batch=lambda b, n: counts.append(n))
    finish(q)
    return {(r["number"], r["timestamp"]): r for r in spark.read.parquet(out + "/snapshot").collect()}


def _run_windowed(spark, log_path, out, mode):
    readings = live_readings(log_stream_source(spark, log_path))
    if mode == "append":
        finish(windowed.windowed_latest_to_parquet(readings, out + "/w", out + "/wckpt", available_now=True))
        return spark.read.parquet(out + "/w")
    finish(windowed.windowed_latest_updates(readings, out + "/u", out + "/uckpt", available_now=True))
    return windowed.last_emissions(spark.read.parquet(out + "/u"))


def _run_view(spark, log_path, out):
    readings = live_readings(log_stream_source(spark, log_path))
    finish(windowed.current_view_to_parquet(readings, out + "/v", out + "/vckpt", available_now=True))
    return {r["name"]: r for r in spark.read.parquet(out + "/v").collect()}


def test_split_window_late_row_and_vanishing_station(spark, tmp_path):
    log_path, out = str(tmp_path / "log"), str(tmp_path)
    counts: list[int] = []
    # First arrival: station 1 at 101 s and 125 s, station 2 once.
    write_log(spark, [
        message(0, at(101), [station(1, bikes=1, last_update=ms(at(100))), station(2, last_update=ms(at(100)))]),
        message(1, at(125), [station(1, bikes=2, last_update=ms(at(120)))]),
    ], log_path)
    snap = _run_live(spark, log_path, out, counts)
    assert {k[0] for k in snap} == {1, 2}
    appended = _run_windowed(spark, log_path, out, "append").collect()
    # Only the window [100, 110) is closed by the watermark (125 s).
    assert {(r["number"], r["window_start"].second) for r in appended} == {(1, 40), (2, 40)}
    # Update mode also emits the window [120, 130) that append mode holds back.
    updates = {(r["number"], r["window_start"].second): r["available_bikes"] for r in _run_windowed(spark, log_path, out, "update").collect()}
    assert updates == {(1, 40): 1, (2, 40): 5, (1, 0): 2}
    view = _run_view(spark, log_path, out)
    assert set(view) == {"001 - STATION", "002 - STATION"}

    # Second arrival: a late row for the closed window [100, 110) and station 1 only.
    write_log(spark, [message(2, at(102), [station(1, bikes=9, last_update=ms(at(101)))])], log_path)
    snap = _run_live(spark, log_path, out, counts)
    # The live job keeps the late row and replaces the snapshot: station 2 vanished.
    assert list(snap) == [(1, at(102).replace(tzinfo=None))]
    assert snap[(1, at(102).replace(tzinfo=None))]["available_bikes"] == 9
    assert counts == [3, 1]
    appended = _run_windowed(spark, log_path, out, "append").collect()
    assert {(r["number"], r["window_start"].second) for r in appended} == {(1, 40), (2, 40)}
    assert [r["available_bikes"] for r in appended if r["number"] == 1] == [1]
    updates = {(r["number"], r["window_start"].second): r["available_bikes"] for r in _run_windowed(spark, log_path, out, "update").collect()}
    # The late row is dropped by the watermark in update mode too.
    assert updates == {(1, 40): 1, (2, 40): 5, (1, 0): 2}
    # The per-name view still holds station 2 and merges the older late reading column by column.
    view = _run_view(spark, log_path, out)
    assert set(view) == {"001 - STATION", "002 - STATION"}
    assert view["001 - STATION"]["available_bikes"] == 2


def test_view_survives_restart_and_older_reading(spark, tmp_path):
    log_path, out = str(tmp_path / "log"), str(tmp_path)
    write_log(spark, [message(0, at(10), [station(1, bikes=3, last_update=ms(at(9)))])], log_path)
    assert _run_view(spark, log_path, out)["001 - STATION"]["available_bikes"] == 3
    write_log(spark, [message(1, at(20), [station(1, bikes=8, last_update=ms(at(1)))])], log_path)
    view = _run_view(spark, log_path, out)
    assert view["001 - STATION"]["available_bikes"] == 3
    assert view["001 - STATION"]["timestamp"] == at(10).replace(tzinfo=None)


def test_snapshot_scan_reads_every_part_file(spark, tmp_path):
    path = str(tmp_path / "snap")
    rows = [(at(i).replace(tzinfo=None), i, "bruxelles", f"{i:03d}", True, False, 10, 5, 5, "OPEN", at(i).replace(tzinfo=None))
            for i in range(50)]
    from dockflow.schemas import SNAPSHOT_SCHEMA

    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).repartition(5).write.parquet(path)
    got = snapshot_scan(spark, path)
    assert got.count() == 50
    assert got.agg(F.countDistinct("number")).first()[0] == 50


def test_latest_start_skips_files_already_in_the_log(spark, tmp_path):
    import time

    log_path, out = str(tmp_path / "log"), str(tmp_path / "out")
    write_log(spark, [message(0, at(1), [station(1, last_update=ms(at(0)))])], log_path)
    time.sleep(1.5)

    def run():
        stream = log_stream_source(spark, log_path, starting="latest", start_path=out + "_start")
        q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "_ckpt")
        finish(q.trigger(availableNow=True).start())
        return sorted(r["offset"] for r in spark.read.schema(LOG_SCHEMA).parquet(out).collect())

    assert run() == []
    # Messages that arrive while the query is stopped are delivered when it resumes.
    time.sleep(1.5)
    write_log(spark, [message(1, at(2), [station(2, last_update=ms(at(0)))])], log_path)
    assert run() == [1]
    assert run() == [1]


def test_snapshot_scan_waits_for_a_complete_folder(spark, tmp_path):
    import glob
    import os
    import shutil

    import pytest

    from dockflow.schemas import SNAPSHOT_SCHEMA

    written, partial = str(tmp_path / "written"), str(tmp_path / "partial")
    rows = [(at(1).replace(tzinfo=None), 1, "bruxelles", "001", True, False, 10, 5, 5, "OPEN", at(0).replace(tzinfo=None))]
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(written)
    # A folder holding data files but no commit marker yet, as during a replacement.
    os.makedirs(partial)
    for f in glob.glob(os.path.join(written, "*.parquet")):
        shutil.copy(f, partial)
    with pytest.raises(TimeoutError):
        snapshot_scan(spark, partial, attempts=2, wait_seconds=0.1)
    open(os.path.join(partial, "_SUCCESS"), "w").close()
    assert snapshot_scan(spark, partial, attempts=2, wait_seconds=0.1).count() == 1
