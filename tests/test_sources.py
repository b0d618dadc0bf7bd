"""Source option building and path handling that need no running service."""

from __future__ import annotations

import datetime as dt

from dockflow.sources.catalog import catalog_json_scan, read_catalog_files, read_station_lists, station_list_scan
from dockflow.sources.log import _stream_path, day_bounds, kafka_options
from dockflow.sources.sinks import kafka_publish_options


def test_kafka_batch_day_options_bound_by_record_time():
    start, end = day_bounds("2024-10-27", "Europe/Brussels")
    opts = kafka_options("broker:9092", "station_status", start_ms=int(start.timestamp() * 1000),
                         end_ms=int(end.timestamp() * 1000))
    assert opts["subscribe"] == "station_status"
    assert opts["failOnDataLoss"] == "false"
    assert opts["startingTimestamp"] == str(int(dt.datetime(2024, 10, 26, 22, tzinfo=dt.timezone.utc).timestamp() * 1000))
    assert opts["endingTimestamp"] == str(int(dt.datetime(2024, 10, 27, 23, tzinfo=dt.timezone.utc).timestamp() * 1000))
    assert opts["startingOffsetsByTimestampStrategy"] == "latest"


def test_kafka_stream_options_tail_from_latest():
    opts = kafka_options("broker:9092", "station_status", starting="latest", min_partitions=64)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "station_status",
                    "failOnDataLoss": "false", "startingOffsets": "latest", "minPartitions": "64"}


def test_day_bounds_follow_clock_changes():
    start, end = day_bounds("2024-10-27", "Europe/Brussels")
    assert (end - start) == dt.timedelta(hours=25)
    start, end = day_bounds("2024-03-31", "Europe/Brussels")
    assert (end - start) == dt.timedelta(hours=23)


def test_single_parquet_files_stream_through_a_glob():
    assert _stream_path("/data/snapshot_log.parquet") == "/data/snapshot_log[.]parquet"
    assert _stream_path("/data/log") == "/data/log"


def test_published_messages_wait_for_the_partition_leader_only():
    assert kafka_publish_options("broker:9092", "station_status") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "station_status", "kafka.acks": "1"}


def test_catalog_files_and_name_lists_are_read_whole(spark, tmp_path):
    # Made-up files; the first is pretty-printed and starts with a byte-order mark.
    (tmp_path / "a.json").write_text('\ufeff[\n  {"number": 1,\n   "name": "A"}\n]\n', encoding="utf-8")
    (tmp_path / "b.json").write_text('[{"number": 2, "name": "B"}, 7]', encoding="utf-8")
    folder = tmp_path / "lists" / "namur"
    folder.mkdir(parents=True)
    (folder / "names-001.json").write_text('["001 - \\u00c9TOILE", "002 - B"]', encoding="utf-8")
    files = read_catalog_files(spark, {"bruxelles": str(tmp_path / "a.json"), "namur": [str(tmp_path / "b.json")]})
    assert sorted((r["city"], r["number"], r["name"]) for r in catalog_json_scan(files).collect()) == [
        ("bruxelles", 1, "A"), ("namur", 2, "B")]
    names = station_list_scan(read_station_lists(spark, str(folder))).collect()
    assert sorted((r["city"], r["pos"], r["name"]) for r in names) == [("namur", 0, "001 - ÉTOILE"), ("namur", 1, "002 - B")]
