"""Writing jobs: reruns, appends, merges, archive and publish (all rows made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from dockflow.operators.integrity import without_orphans
from dockflow.plans.catalog_load import load_catalog
from dockflow.plans.daily import append_facts, daily_rollup, day_facts, facts_read, history_read, upsert_facts
from dockflow.plans.log_jobs import archive_log, publish_documents, read_file_log
from dockflow.schemas import FACTS_SCHEMA
from dockflow.sources.sinks import overwrite_partitions, replace_table
from helpers import UTC, log_df, message, ms, station

DAY = dt.datetime(2024, 3, 5, tzinfo=UTC)


def _day_log(spark):
    yesterday = DAY - dt.timedelta(hours=30)
    return log_df(spark, [
        message(0, DAY + dt.timedelta(hours=1), [station(1, bikes=2, last_update=ms(DAY + dt.timedelta(minutes=50))),
                                                 station(7, bikes=1, last_update=ms(DAY)),
                                                 station(3, city="namur", bikes=4, last_update=ms(yesterday))]),
        message(1, DAY + dt.timedelta(hours=1, seconds=10), [station(1, bikes=4, last_update=ms(DAY + dt.timedelta(minutes=59))),
                                                             station(None, bikes=1, last_update=ms(DAY))]),
        message(2, DAY + dt.timedelta(days=1), [station(1, bikes=9, last_update=ms(DAY + dt.timedelta(days=1)))]),
    ])


def _catalog(spark):
    return spark.createDataFrame([("bruxelles", 1), ("namur", 3)], "city string, number int")


def test_daily_rollup_rejects_orphans_and_reruns_idempotently(spark, tmp_path):
    facts_path, rejects_path = str(tmp_path / "bikes"), str(tmp_path / "rejects")
    stored = daily_rollup(_day_log(spark), _catalog(spark), facts_path, rejects_path, DAY.date())
    rows = {(r["contract_name"], r["number"], r["date"], r["hour"]): r for r in stored.collect()}
    # Station 7 is an orphan; a null number passes; the stale Namur station is dated the day before.
    assert set(rows) == {("bruxelles", 1, DAY.date(), 0), ("bruxelles", None, DAY.date(), 0),
                         ("namur", 3, (DAY - dt.timedelta(hours=30)).date(), 18)}
    assert rows[("bruxelles", 1, DAY.date(), 0)]["mean_available_bikes"] == 3
    assert len({r["id"] for r in rows.values()}) == 3
    rejected = spark.read.parquet(rejects_path).collect()
    assert [(r["contract_name"], r["number"]) for r in rejected] == [("bruxelles", 7)]

    # A rerun replaces the day; another day's partition is left as it was.
    daily_rollup(_day_log(spark), _catalog(spark), facts_path, rejects_path, (DAY + dt.timedelta(days=1)).date())
    again = daily_rollup(_day_log(spark), _catalog(spark), facts_path, rejects_path, DAY.date())
    assert again.count() == 3
    assert facts_read(spark, facts_path).count() == 4


def test_a_rerun_after_the_catalog_changed_leaves_no_old_rows(spark, tmp_path):
    facts_path, rejects_path = str(tmp_path / "bikes"), str(tmp_path / "rejects")

    def run(stations):
        catalog = spark.createDataFrame(stations, "city string, number int")
        stored = daily_rollup(_day_log(spark), catalog, facts_path, rejects_path, DAY.date())
        schema = "contract_name string, number int"
        rejected = spark.read.schema(schema).parquet(f"{rejects_path}/ingest_day={DAY.date()}")
        return {r["number"] for r in stored.collect()}, {r["number"] for r in rejected.collect()}

    assert run([("bruxelles", 1), ("namur", 3)]) == ({1, 3, None}, {7})
    assert run([("bruxelles", 1), ("bruxelles", 7), ("namur", 3)]) == ({1, 3, 7, None}, set())
    assert run([]) == ({None}, {1, 3, 7})


def test_an_archived_day_that_is_now_empty_is_emptied(spark, tmp_path):
    path = str(tmp_path / "log")
    archive_log(_day_log(spark), path)
    other_day = (DAY + dt.timedelta(days=1)).date()
    archive_log(_day_log(spark).where("offset = 2"), path, DAY.date())
    assert [(r["offset"], r["ingest_day"]) for r in read_file_log(spark, path).collect()] == [(2, other_day)]


def test_each_input_is_parsed_once(spark, tmp_path):
    log, stations = _day_log(spark), _catalog(spark)
    log.write.parquet(str(tmp_path / "log"))
    facts = without_orphans(day_facts(spark.read.parquet(str(tmp_path / "log")), DAY.date()), stations)
    assert facts._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def _history(spark, path):
    rows = [
        (1, dt.date(2024, 3, 5), "bruxelles", 1, 0, 20, 1, 19),
        (2, dt.date(2024, 3, 5), "bruxelles", 1, 0, 20, 2, 18),
        (3, dt.date(2024, 3, 4), "namur", 3, 5, 10, 5, 5),
        (4, None, "bruxelles", None, None, 10, 5, 5),
    ]
    df = spark.createDataFrame(rows, FACTS_SCHEMA)
    return df


def _new_facts(spark):
    return spark.createDataFrame(
        [(dt.date(2024, 3, 5), "bruxelles", 1, 0, 20, 3, 17), (dt.date(2024, 3, 5), "bruxelles", 2, 0, 20, 3, 17),
         (None, "bruxelles", None, None, 12, 6, 6)],
        "date date, contract_name string, number int, hour int, bike_stands int, mean_available_bikes int, mean_available_stands int",
    )


def test_append_is_a_plain_append_with_new_ids(spark, tmp_path):
    path = str(tmp_path / "hist")
    replace_table(_history(spark, path), path)
    first = append_facts(spark, path, _new_facts(spark))
    assert sorted(r["id"] for r in first.collect()) == [5, 6, 7]
    append_facts(spark, path, _new_facts(spark))
    all_rows = history_read(spark, path)
    assert all_rows.count() == 10
    assert sorted(r["id"] for r in all_rows.where(F.col("id") <= 4).collect()) == [1, 2, 3, 4]


def _without_ids(rows):
    return sorted((tuple(r)[1:] for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_upsert_replaces_merged_keys_only(spark, tmp_path):
    path = str(tmp_path / "hist")
    overwrite_partitions(_history(spark, path), path, ["date"])
    merged = upsert_facts(spark, path, _new_facts(spark)).collect()
    by_key = {}
    for r in merged:
        by_key.setdefault((r["date"], r["contract_name"], r["number"], r["hour"]), []).append(r)
    assert all(len(v) == 1 for v in by_key.values())
    assert by_key[(dt.date(2024, 3, 5), "bruxelles", 1, 0)][0]["mean_available_bikes"] == 3
    assert by_key[(dt.date(2024, 3, 5), "bruxelles", 1, 0)][0]["id"] > 4
    assert by_key[(None, "bruxelles", None, None)][0]["bike_stands"] == 12
    assert by_key[(dt.date(2024, 3, 4), "namur", 3, 5)][0]["id"] == 3
    again = upsert_facts(spark, path, _new_facts(spark)).collect()
    assert _without_ids(again) == _without_ids(merged)


def test_archive_rerun_replaces_only_its_day(spark, tmp_path):
    path = str(tmp_path / "log")
    log = _day_log(spark)
    archive_log(log, path)
    archive_log(log, path, DAY.date())
    archive_log(log, path, DAY.date())
    got = read_file_log(spark, path)
    assert got.count() == 3
    assert {(r["offset"], r["ingest_day"]) for r in got.collect()} == {
        (0, DAY.date()), (1, DAY.date()), (2, (DAY + dt.timedelta(days=1)).date())}


def test_publish_appends_new_unique_offsets(spark, tmp_path):
    path = str(tmp_path / "log")
    archive_log(_day_log(spark), path)
    docs = spark.createDataFrame([(json.dumps([station(1)]), DAY), (json.dumps([station(1)]), DAY)],
                                 "payload string, fetched_at timestamp")
    published = publish_documents(spark, docs, path).collect()
    assert len(published) == 2
    assert all(r["key"] is None and r["offset"] > 2 for r in published)
    assert len({r["offset"] for r in published}) == 2
    assert read_file_log(spark, path).count() == 5
    assert json.loads(bytes(published[0]["value"]).decode("utf-8"))[0]["number"] == 1


def test_catalog_load_rejects_whole_keys_and_reruns(spark, tmp_path):
    bom = "\ufeff"  # byte-order mark that some catalog files start with
    files = spark.createDataFrame([
        ("catalog/bruxelles/a.json", "bruxelles", bom + json.dumps([{"number": 1, "name": "001 - A", "address": "x",
                                                                     "latitude": 50, "longitude": 4.3, "extra": 1}])),
        ("catalog/bruxelles/b.json", "bruxelles", json.dumps([{"number": 2, "name": "002 - B"}, {"number": 2, "name": "002 - b"},
                                                               {"number": None, "name": "NULL"}], indent=2) + "\n"),
        ("catalog/namur/a.json", "namur", json.dumps([{"number": 1, "name": "001 - Namur station with a long name"}])),
    ], "path string, city string, body string")
    out = str(tmp_path)
    load_catalog(files, out + "/stations", out + "/rejects")
    load_catalog(files, out + "/stations", out + "/rejects")
    stations = {(r["city"], r["number"]): r for r in spark.read.parquet(out + "/stations").collect()}
    assert set(stations) == {("bruxelles", 1), ("namur", 1)}
    assert stations[("bruxelles", 1)]["latitude"] == 50.0
    assert stations[("namur", 1)]["name"] == "001 - Namur station with a long name"
    assert spark.read.parquet(out + "/rejects").count() == 3
    load_catalog(files, out + "/cut", out + "/rejects2", cut_widths=True)
    assert {r["name"] for r in spark.read.parquet(out + "/cut").collect()} == {"001 - A", "001 - Namu"}
