"""Newest-reading, rollup, id and key rules on hand-made rows (all rows made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from dockflow.operators.catalog import fit_string_widths
from dockflow.operators.ids import fact_ids
from dockflow.operators.integrity import foreign_key_check, primary_key_check, split_by_key
from dockflow.operators.latest import current_by_name, current_by_station, grouped_map_per_window, latest_per_window
from dockflow.operators.parse import parse_readings
from dockflow.operators.rollup import hourly_rollup
from dockflow.plans.cards import station_cards
from dockflow.sources.log import log_day_scan
from helpers import at, log_df, message, ms, station


def test_shared_number_ties_and_window_edges(spark):
    t0 = at(0)
    log = log_df(spark, [
        message(0, at(1), [station(1, city="bruxelles", bikes=1, last_update=ms(t0)),
                           station(1, city="namur", bikes=2, last_update=ms(t0))]),
        # Same last_update polled later in the same window: the later poll wins the tie.
        message(1, at(5), [station(1, city="bruxelles", bikes=3, last_update=ms(t0))]),
        # 9.999 s and 10.000 s fall in different windows.
        message(2, at(9.999), [station(2, bikes=4, last_update=ms(t0))]),
        message(3, at(10.0), [station(2, bikes=6, last_update=ms(t0))]),
    ])
    rows = latest_per_window(parse_readings(log)).collect()
    by_key = {(r["contract_name"], r["number"], r["window_start"]): r["available_bikes"] for r in rows}
    w0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    w1 = dt.datetime(2024, 1, 1, 12, 0, 10)
    assert by_key == {("bruxelles", 1, w0): 3, ("namur", 1, w0): 2, ("bruxelles", 2, w0): 4, ("bruxelles", 2, w1): 6}
    assert current_by_station(parse_readings(log)).count() == 3


def test_rows_without_update_time_and_row_versus_column(spark):
    log = log_df(spark, [
        message(0, at(1), [station(1, bikes=4, last_update=None)]),
        message(1, at(2), [station(1, bikes=7, last_update=None)]),
        message(2, at(3), [station(2, bikes=4, last_update=ms(at(0)))]),
        message(3, at(4), [station(2, bikes=None, last_update=ms(at(1)))]),
    ])
    readings = parse_readings(log)
    newest = {r["number"]: r for r in latest_per_window(readings).collect()}
    assert newest[1]["available_bikes"] == 7 and newest[1]["last_update"] is None
    assert newest[2]["available_bikes"] is None
    view = {r["name"]: r for r in current_by_name(readings).collect()}
    assert view["002 - STATION"]["available_bikes"] == 4
    facts = hourly_rollup(readings).where(F.col("number") == 1).collect()
    assert len(facts) == 1 and facts[0]["date"] is None and facts[0]["hour"] is None


def test_grouped_map_matches_latest_per_window(spark):
    records = []
    for i in range(40):
        els = [station(n, bikes=(i * n) % 9, last_update=ms(at(i - (i % 3)))) for n in (1, 2, 3)]
        records.append(message(i, at(i * 1.7), els))
    readings = parse_readings(log_df(spark, records))
    a = sorted(tuple(r) for r in latest_per_window(readings).drop("window_start").collect())
    b = sorted(tuple(r) for r in grouped_map_per_window(readings).collect())
    assert a == b


def test_frame_function_gets_each_window_apart(spark):
    t = ms(at(0))
    log = log_df(spark, [
        message(0, at(1), [station(1, bikes=1, last_update=t), station(None, bikes=7, last_update=t)]),
        message(1, at(12), [station(1, bikes=10, last_update=t)]),
        message(2, at(9), [station(1, bikes=2, last_update=t)]),
        message(2, at(9), [station(1, bikes=2, last_update=t)]),
    ])
    readings = parse_readings(log)
    columns = readings.columns

    def total(window):
        assert list(window.columns) == columns
        window["available_bikes"] = window["available_bikes"].sum()
        return window[["number", "available_bikes"]].head(1)

    found = grouped_map_per_window(readings, total, "number int, available_bikes int").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 10), (1, 5), (None, 7)]
    # A message without a time belongs to no window.
    timeless = parse_readings(log_df(spark, [message(3, None, [station(1, last_update=t)])]))
    assert grouped_map_per_window(readings.unionByName(timeless)).count() == 3


def test_truncated_means_count_every_reading(spark):
    t = at(0)
    log = log_df(spark, [
        message(0, at(1), [station(1, bikes=2, stands=1, last_update=ms(t)), station(2, bikes=0, last_update=ms(t))]),
        message(1, at(2), [station(1, bikes=3, stands=2, last_update=ms(t)), station(2, bikes=0, last_update=ms(t))]),
        message(2, at(3), [station(1, bikes=3, stands=None, last_update=ms(t)), station(2, bikes=0, last_update=ms(t))]),
        message(3, at(4), [station(1, bikes=3, stands=None, last_update=ms(t)), station(2, bikes=8, last_update=ms(t))]),
    ])
    facts = {r["number"]: r for r in hourly_rollup(parse_readings(log)).collect()}
    assert facts[1]["mean_available_bikes"] == 2
    assert facts[1]["mean_available_stands"] == 1
    assert facts[2]["mean_available_bikes"] == 2


def test_day_bounds_include_the_last_second_only(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = log_df(spark, [
        message(0, day - dt.timedelta(milliseconds=1), "[]"),
        message(1, day, "[]"),
        message(2, day + dt.timedelta(hours=23, minutes=59, seconds=59.5), "[]"),
        message(3, day + dt.timedelta(days=1), "[]"),
    ])
    assert sorted(r["offset"] for r in log_day_scan(log, "2024-01-01").collect()) == [1, 2]
    # A Brussels winter day runs from 23:00 UTC the day before to 23:00 UTC.
    assert sorted(r["offset"] for r in log_day_scan(log, "2024-01-01", "Europe/Brussels").collect()) == [0, 1]


def test_fact_ids_are_dense_and_independent_of_partitioning(spark):
    rows = [(dt.date(2024, 1, 1 + d % 2), c, n, h, 1, 1, 1)
            for d in range(2) for c in ("a", "b", None) for n in (1, 2, None) for h in (0, 5, None)]
    facts = spark.createDataFrame(rows, "date date, contract_name string, number int, hour int, bike_stands int, "
                                        "mean_available_bikes int, mean_available_stands int")
    one = {tuple(r)[1:]: r["id"] for r in fact_ids(facts.coalesce(1), start=10).collect()}
    many = {tuple(r)[1:]: r["id"] for r in fact_ids(facts.repartition(7), start=10).collect()}
    assert sorted(one.values()) == list(range(10, 10 + len(rows)))
    assert one == many


def test_key_checks(spark):
    cat = spark.createDataFrame(
        [("bruxelles", 1, "A"), ("bruxelles", 1, "a"), ("bruxelles", None, "B"), ("namur", 1, "C"), (None, 2, "D")],
        "city string, number int, name string",
    )
    bad = sorted((r["city"] or "", r["number"] or 0, r["n"]) for r in primary_key_check(cat).collect())
    assert bad == [("", 2, 1), ("bruxelles", 0, 1), ("bruxelles", 1, 2)]
    accepted, rejected = split_by_key(cat)
    assert [(r["city"], r["number"]) for r in accepted.collect()] == [("namur", 1)]
    assert rejected.count() == 4
    facts = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "namur", 1, 0), (dt.date(2024, 1, 1), "namur", 9, 0), (dt.date(2024, 1, 1), "namur", None, 0)],
        "date date, contract_name string, number int, hour int",
    )
    assert [r["number"] for r in foreign_key_check(facts, cat).collect()] == [9]


def test_long_names_are_cut_by_code_points(spark):
    df = spark.createDataFrame([("bruxelles", "0001 - STATION", "é" * 120), ("x", None, "short")],
                               "city string, name string, address string")
    got = fit_string_widths(df).collect()
    assert got[0]["name"] == "0001 - STA" and got[0]["address"] == "é" * 100
    assert got[1]["name"] is None and got[1]["address"] == "short"


def test_station_cards_answer_every_listed_name(spark):
    t = at(0)
    log = log_df(spark, [message(0, at(1), [station(1, name="001 - GARE", bikes=5, stands=15, status="OPEN",
                                                    banking=False, last_update=ms(t))])])
    lists = spark.createDataFrame(
        [("lists/bruxelles/names-000.json", json.dumps(["001 - GARE", "999 - GONE", "001 - GARE"]))],
        "path string, body string",
    )
    cards = {r["name"]: r for r in station_cards(parse_readings(log), lists).collect()}
    assert len(cards) == 2
    gare = cards["001 - GARE"]
    assert (gare["found"], gare["available_bikes"], gare["available_bike_stands"], gare["is_open"], gare["has_banking"]) == (
        True, 5, 15, True, False)
    gone = cards["999 - GONE"]
    assert (gone["found"], gone["available_bikes"], gone["is_open"], gone["has_banking"], gone["has_bonus"]) == (
        False, None, False, False, False)


def test_status_changes_cross_day_blocks(spark):
    from dockflow.operators.reports import station_status_changes

    day = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    reports = [(day, "OPEN"), (day + dt.timedelta(seconds=30), "CLOSED"), (day + dt.timedelta(minutes=2), "CLOSED"),
               (day + dt.timedelta(days=2), "OPEN"), (day + dt.timedelta(days=2, minutes=1), None)]
    # The same report repeated in a later poll must not count as a change.
    records = [message(i, t + dt.timedelta(seconds=5), [station(1, status=s, last_update=ms(t))]) for i, (t, s) in enumerate(reports)]
    records.append(message(9, day + dt.timedelta(days=3), [station(1, status="OPEN", last_update=ms(reports[3][0]))]))
    got = sorted((r["from_status"], r["to_status"], r["last_update"]) for r in station_status_changes(parse_readings(log_df(spark, records))).collect())
    assert got == [("CLOSED", "OPEN", reports[3][0].replace(tzinfo=None)), ("OPEN", "CLOSED", reports[1][0].replace(tzinfo=None))]


def test_rebalancing_flows_pair_reports_across_midnight(spark):
    from dockflow.operators.reports import station_rebalancing_flows

    t0 = dt.datetime(2024, 1, 1, 23, 50, tzinfo=dt.timezone.utc)
    reports = [(t0, 5), (t0 + dt.timedelta(minutes=5), None), (t0 + dt.timedelta(minutes=20), 2),
               (t0 + dt.timedelta(minutes=25), 9), (t0 + dt.timedelta(minutes=30), 9)]
    records = [message(i, t + dt.timedelta(seconds=3), [station(1, bikes=b, last_update=ms(t))]) for i, (t, b) in enumerate(reports)]
    got = {(r["date"], r["hour"]): (r["gained"], r["lost"], r["changes"])
           for r in station_rebalancing_flows(parse_readings(log_df(spark, records))).collect()}
    # 5 -> 2 after midnight skips the report without a count; then 2 -> 9 and 9 -> 9.
    assert got == {(dt.date(2024, 1, 2), 0): (7, 3, 2)}


def test_busiest_stations_rank_ties_by_number_and_keep_top_only(spark):
    from dockflow.operators.reports import busiest_stations

    d = dt.date(2024, 1, 1)
    flows = spark.createDataFrame(
        [(d, "bruxelles", 7, 0, 2, 1, 2), (d, "bruxelles", 7, 1, 1, 1, 1),  # station 7: 3 + 2 = 5 moved
         (d, "bruxelles", 3, 5, 2, 3, 2),                                  # station 3: 5 moved, ties with 7
         (d, "bruxelles", 9, 5, 9, 0, 1),                                  # station 9: 9 moved
         (d, "bruxelles", 1, 5, 0, 0, 0),                                  # station 1: nothing moved
         (d, "namur", 7, 5, 1, 1, 2)],
        "date date, contract_name string, number int, hour int, gained long, lost long, changes long",
    )
    got = [(r["contract_name"], r["rank"], r["number"], r["moved"], r["changes"])
           for r in busiest_stations(flows, top=3).orderBy("contract_name", "rank").collect()]
    assert got == [("bruxelles", 1, 9, 9, 1), ("bruxelles", 2, 3, 5, 2), ("bruxelles", 3, 7, 5, 3), ("namur", 1, 7, 2, 2)]


def test_dock_shortfall_counts_only_complete_readings(spark):
    from dockflow.operators.reports import dock_shortfall

    t = at(0)
    log = log_df(spark, [
        message(0, at(1), [station(1, bikes=5, stands=15, cap=20, last_update=ms(t)),   # adds up
                           station(2, bikes=5, stands=10, cap=20, last_update=ms(t)),   # 5 out of service
                           station(3, bikes=None, stands=1, cap=20, last_update=ms(t)),  # incomplete: skipped
                           station(4, bikes=12, stands=10, cap=20, last_update=ms(t))]),  # 2 too many
        message(1, at(30), [station(2, bikes=5, stands=13, cap=20, last_update=ms(at(20)))]),
    ])
    got = {r["number"]: (r["readings"], r["short"], r["over"], r["max_shortfall"])
           for r in dock_shortfall(parse_readings(log)).collect()}
    assert got == {2: (2, 2, 0, 5), 4: (1, 0, 1, None)}


def test_status_durations_split_spans_at_midnight(spark):
    from dockflow.operators.reports import station_status_durations

    t0 = dt.datetime(2024, 1, 1, 22, 0, tzinfo=dt.timezone.utc)
    reports = [(t0, "OPEN"), (t0 + dt.timedelta(hours=1), "CLOSED"),            # OPEN 22:00-23:00
               (t0 + dt.timedelta(hours=4), None),                              # CLOSED 23:00-02:00 across midnight
               (t0 + dt.timedelta(hours=5), "OPEN"),                            # no status: not counted
               (t0 + dt.timedelta(days=2, hours=4, minutes=30), "CLOSED")]      # OPEN 03:00 on the 2nd to 02:30 on the 4th
    records = [message(i, t + dt.timedelta(seconds=3), [station(1, status=s, last_update=ms(t))]) for i, (t, s) in enumerate(reports)]
    # A later poll repeating an earlier report adds no span.
    records.append(message(9, t0 + dt.timedelta(days=5), [station(1, status="OPEN", last_update=ms(reports[3][0]))]))
    got = {(r["date"], r["status"]): r["duration_ms"]
           for r in station_status_durations(parse_readings(log_df(spark, records))).collect()}
    hour = 3_600_000
    assert got == {
        (dt.date(2024, 1, 1), "OPEN"): hour,
        (dt.date(2024, 1, 1), "CLOSED"): hour,
        (dt.date(2024, 1, 2), "CLOSED"): 2 * hour,
        (dt.date(2024, 1, 2), "OPEN"): 21 * hour,
        (dt.date(2024, 1, 3), "OPEN"): 24 * hour,
        (dt.date(2024, 1, 4), "OPEN"): 2 * hour + hour // 2,
    }


def test_empty_full_durations_weight_by_time_until_the_next_report(spark):
    from dockflow.operators.reports import station_empty_full_durations

    t0 = dt.datetime(2024, 1, 1, 20, 0, tzinfo=dt.timezone.utc)
    reports = [(t0, 0, 10), (t0 + dt.timedelta(hours=1), 5, 0),     # empty 20-21, then full 21-23
               (t0 + dt.timedelta(hours=3), None, 3),               # bike count missing 23-00: observed only
               (t0 + dt.timedelta(hours=4), 0, 9)]                  # newest report: no known end
    records = [message(i, t + dt.timedelta(seconds=2), [station(1, bikes=b, stands=s, last_update=ms(t))])
               for i, (t, b, s) in enumerate(reports)]
    got = [(r["date"], r["observed_ms"], r["empty_ms"], r["full_ms"])
           for r in station_empty_full_durations(parse_readings(log_df(spark, records))).collect()]
    hour = 3_600_000
    assert got == [(dt.date(2024, 1, 1), 4 * hour, hour, 2 * hour)]


def test_hourly_profile_spreads_hourly_means_across_dates(spark):
    from dockflow.operators.rollup import hourly_profile

    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    facts = spark.createDataFrame(
        [(d1, "namur", 4, 8, 20, 2, 18), (d2, "namur", 4, 8, 20, 7, None), (d3, "namur", 4, 8, 20, None, 10),
         (d1, "namur", 4, 9, 20, 5, 15),
         (None, "namur", 4, 8, 20, 100, 100), (d1, "namur", None, 8, 20, 100, 100)],  # no date / no station: left out
        "date date, contract_name string, number int, hour int, bike_stands int, "
        "mean_available_bikes int, mean_available_stands int",
    )
    got = {r["hour"]: (r["days"], r["min_bikes"], r["avg_bikes"], r["max_bikes"], r["avg_free_docks"])
           for r in hourly_profile(facts).collect()}
    assert got == {8: (3, 2, 4.5, 7, 14.0), 9: (1, 5, 5.0, 5, 15.0)}


def test_status_durations_follow_local_days_across_the_clock_change(spark):
    from dockflow.operators.reports import station_empty_full_durations, station_status_durations

    # Brussels leaves summer time on 2024-10-27: that local day lasts 25 hours.
    utc = dt.timezone.utc
    t0 = dt.datetime(2024, 10, 26, 20, 0, tzinfo=utc)   # 22:00 local on the 26th (UTC+2)
    t1 = dt.datetime(2024, 10, 27, 23, 30, tzinfo=utc)  # 00:30 local on the 28th (UTC+1)
    records = [message(0, t0, [station(1, status="OPEN", bikes=0, last_update=ms(t0))]),
               message(1, t1, [station(1, status="CLOSED", bikes=3, last_update=ms(t1))])]
    readings = parse_readings(log_df(spark, records))
    hour = 3_600_000
    got = {r["date"]: r["duration_ms"] for r in station_status_durations(readings, tz="Europe/Brussels").collect()}
    assert got == {dt.date(2024, 10, 26): 2 * hour, dt.date(2024, 10, 27): 25 * hour, dt.date(2024, 10, 28): hour // 2}
    got = {r["date"]: (r["observed_ms"], r["empty_ms"])
           for r in station_empty_full_durations(readings, tz="Europe/Brussels").collect()}
    assert got[dt.date(2024, 10, 27)] == (25 * hour, 25 * hour)
    utc_days = {r["date"]: r["duration_ms"] for r in station_status_durations(readings).collect()}
    assert utc_days == {dt.date(2024, 10, 26): 4 * hour, dt.date(2024, 10, 27): 23 * hour + hour // 2}
