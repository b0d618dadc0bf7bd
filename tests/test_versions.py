"""Snapshot versions and the feed folder: complete versions only, nothing twice across stops and failures."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from dockflow.functions.timeparts import utc_date
from dockflow.plans import streams
from dockflow.session import read_table
from dockflow.streaming import versions
from dockflow.streaming.live import live_readings, snapshot_rows
from helpers import at, log_df, message, station, write_log

DAY = 86400


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_each_day_of_a_log_is_one_version(spark, root):
    log = read_table(spark, root, "snapshot_log")
    days = sorted(r[0] for r in log.select(utc_date("timestamp")).distinct().collect())
    expected = Counter()
    for version, day in enumerate(days, 1):
        of_day = snapshot_rows(live_readings(log.where(utc_date("timestamp") == day)))
        expected.update((version, *r) for r in of_day.collect())
    assert rows(streams.live_snapshot_versions_job(spark, root)) == expected


def test_versions_go_on_after_a_stop_and_an_opened_one_stays(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path)
    write_log(spark, [message(0, at(0), [station(1, bikes=1)]), message(1, at(DAY), [station(1, city="namur")])], log)
    path = streams.publish_versions(spark, log, out)
    assert versions.current_snapshot(spark, path).count() == 0  # the second day has no reading of the city
    write_log(spark, [message(2, at(2 * DAY), [station(1, bikes=3)])], log)
    streams.publish_versions(spark, log, out)
    opened = versions.current_snapshot(spark, path)
    write_log(spark, [message(3, at(5), [station(1, bikes=4)])], log)
    streams.publish_versions(spark, log, out)
    assert [r.available_bikes for r in opened.collect()] == [3]
    assert [r.available_bikes for r in versions.current_snapshot(spark, path).collect()] == [4]
    assert {(r.version, r.available_bikes) for r in versions.all_versions(spark, path).collect()} == {(1, 1), (3, 3), (4, 4)}


def test_a_broken_write_shows_nothing_and_its_repeat_is_published_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "snapshot")
    publish = versions.publish_batch(path)
    publish(log_df(spark, [message(0, at(0), [station(1, bikes=1)])]), 0)
    batch = log_df(spark, [message(1, at(DAY), [station(1, bikes=2)])])

    def breaks_off(*_):
        raise OSError("made-up failure after the rows are stored")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "enumerate", breaks_off, raising=False)
        with pytest.raises(OSError):
            publish(batch, 1)
    assert len(os.listdir(tmp_path / "snapshot" / "rows")) == 2
    assert [r.available_bikes for r in versions.current_snapshot(spark, path).collect()] == [1]
    publish(batch, 1)
    publish(batch, 1)
    assert sorted((r.version, r.available_bikes) for r in versions.all_versions(spark, path).collect()) == [(1, 1), (2, 2)]


def test_a_folder_without_versions_says_so(spark, tmp_path):
    spark.createDataFrame([], versions.VERSION).write.parquet(str(tmp_path / "versions"))
    with pytest.raises(LookupError):
        versions.current_snapshot(spark, str(tmp_path))


def test_documents_arrive_once_also_from_old_files(spark, tmp_path):
    folder, out = tmp_path / "feed", str(tmp_path)
    put = lambda *documents: spark.createDataFrame(
        [(name, bytearray(content)) for name, content in documents], "name string, content binary"
    ).coalesce(1).write.mode("append").parquet(str(folder))
    put(("b", b"[]"), ("c", b""))
    streams.resume_feed(spark, str(folder), out, "first")
    before = set(folder.glob("*.parquet"))
    put(("a", b"[]"), ("d", b"\xff\x00"))
    for new in set(folder.glob("*.parquet")) - before:
        os.utime(new, (1_000_000_000, 1_000_000_000))
    streams.resume_feed(spark, str(folder), out, "second")
    received = streams.resume_feed(spark, str(folder), out, "third").collect()
    assert sorted((r.name, bytes(r.content), r.start) for r in received) == [
        ("a", b"[]", "second"), ("b", b"[]", "first"), ("c", b"", "first"), ("d", b"\xff\x00", "second")]
