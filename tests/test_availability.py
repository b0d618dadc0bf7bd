"""Timeline, nearest station, alerts, forecast, groups and catalog refresh against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dockflow.operators import availability, forecast
from dockflow.operators.parse import parse_readings
from dockflow.operators.reports import implausible_time_report
from dockflow.plans import availability as jobs
from dockflow.plans import catalog_load
from dockflow.session import read_table
from helpers import at, log_df, message, ms, station, write_log

DAY = dt.datetime(2024, 10, 27)


def known_readings(spark, root, table, plausible=True):
    log = read_table(spark, root, table)
    wrong = {(r.partition, r.offset, r.pos) for r in implausible_time_report(log).collect()} if plausible else set()
    return [r for r in parse_readings(log).collect()
            if r.contract_name is not None and r.number is not None and (r.partition, r.offset, r.pos) not in wrong]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_timeline_holds_the_newest_reading_at_each_mark(spark, root):
    stations = defaultdict(list)
    for r in known_readings(spark, root, "snapshot_log"):
        stations[r.contract_name, r.number].append(r)
    expected = Counter()
    for key, readings in stations.items():
        for mark in (DAY + dt.timedelta(minutes=10 * i) for i in range(144)):
            seen = [r for r in readings if r.timestamp <= mark]
            if seen:
                r = max(seen, key=lambda r: (r.last_update or dt.datetime.min, r.timestamp, r.partition, r.offset, r.pos))
                age = (mark - r.timestamp) // dt.timedelta(milliseconds=1)
                expected[mark, *key, r.available_bikes, r.available_bike_stands, r.status, r.last_update, age] += 1
    assert rows(jobs.availability_timeline_job(spark, root)) == expected


def metres(a, b):
    north, east = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    chord = math.sin(north / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(east / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(chord))) + 0.5)


def test_nearest_station_had_a_bike_in_the_same_window(spark, root, tmp_path):
    catalog_load.load_catalog(read_table(spark, root, "metro_catalog"), str(tmp_path / "s"), str(tmp_path / "r"))
    places = {(r.city, r.number): (r.latitude, r.longitude) for r in spark.read.parquet(str(tmp_path / "s")).collect()
              if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180}
    readings = known_readings(spark, root, "metro_log", plausible=False)
    window = lambda r: (r.contract_name, (r.timestamp - DAY) // dt.timedelta(seconds=10))
    with_bikes = defaultdict(set)
    for r in readings:
        if r.available_bikes and r.available_bikes > 0:
            with_bikes[window(r)].add(r.number)
    expected = Counter()
    for r in readings:
        if r.available_bikes == 0:
            city, here = r.contract_name, places.get((r.contract_name, r.number))
            near = [(metres(here, places[city, n]), n) for n in with_bikes[window(r)]
                    if here and n != r.number and (city, n) in places]
            distance, number = min(near, default=(None, None))
            expected[r.partition, r.offset, r.pos, r.timestamp, city, r.number, number, distance] += 1
    assert rows(jobs.nearest_station_with_bikes(spark, root)) == expected


def test_equal_distances_go_to_the_lower_number_and_places_off_the_globe_count_for_none(spark):
    # Made-up stations: 2 and 3 lie equally far from 1, and 4 has an impossible latitude.
    stations = spark.createDataFrame(
        [("a", 1, 50.0, 4.0), ("a", 3, 50.01, 4.0), ("a", 2, 49.99, 4.0), ("a", 4, 95.0, 4.0), ("b", 5, 50.0, 4.0)],
        "city string, number int, latitude double, longitude double")
    near = {r.number: r.numbers for r in availability.neighbours(stations).collect()}
    assert near == {1: [2, 3], 2: [1, 3], 3: [1, 2], 5: []}


def expected_alerts(readings):
    reports = defaultdict(dict)
    for r in sorted(readings, key=lambda r: (r.timestamp, r.partition, r.offset, r.pos)):
        if r.last_update is not None and r.available_bikes is not None:
            reports[r.contract_name, r.number].setdefault(r.last_update, r.available_bikes)
    found = Counter()
    for key, bikes in reports.items():
        since = alert = None
        for update in [*sorted(bikes), None]:
            if update is not None and bikes[update] == 0:
                since = since or update
                alert = alert or (update if update - since >= dt.timedelta(minutes=30) else None)
            else:
                if alert:
                    found[*key, since, alert, update] += 1
                since = alert = None
    return found


def test_alerts_of_a_whole_log(spark, root):
    assert rows(jobs.empty_station_alert_job(spark, root)) == expected_alerts(known_readings(spark, root, "metro_log"))


def test_alerts_resume_and_heed_late_reports(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path)
    minute = lambda m: at(60 * m)
    naive = lambda m: None if m is None else minute(m).replace(tzinfo=None)

    def arrive(offset, *reports):
        # Made-up reports (minute, bikes) of one station, each in a message of its own.
        write_log(spark, [message(offset + i, minute(m), [station(1, bikes=b, last_update=ms(minute(m)))])
                          for i, (m, b) in enumerate(reports)], log)
        alerts = rows(jobs.resume_alerts(spark, log, out))
        return alerts, spark.read.parquet(out + "/alerts").count()

    def alert(*minutes):
        return Counter([("bruxelles", 1, *map(naive, minutes))])

    assert arrive(0, (0, 0), (31, 0)) == (alert(0, 31, None), 1)
    # Another report without bikes changes nothing, so nothing is written.
    assert arrive(2, (40, 0)) == (alert(0, 31, None), 1)
    assert arrive(3, (50, 4)) == (alert(0, 31, 50), 2)
    # A late report of a bike at minute 5 shortens the outage, which still lasts from 31 to 40 only.
    assert arrive(4, (5, 1)) == (Counter(), 3)


def test_forecast_beats_the_present_number_and_ignores_later_messages(spark, root):
    log = read_table(spark, root, "metro_log")

    def forecasts(messages):
        readings = availability.plausible_station_readings(messages, ["available_bikes"])
        return forecast.bike_forecasts(
            availability.availability_timeline(readings, "2024-10-27", values=("available_bikes",)), jobs.NOON).toPandas()

    whole = forecasts(log)
    judged = whole.dropna(subset=["actual_bikes"])
    error = (judged.predicted_bikes - judged.actual_bikes).abs().mean()
    assert error <= 0.9 * (judged.bikes_now - judged.actual_bikes).abs().mean()
    assert (whole.predicted_bikes >= 0).all()

    until = dt.datetime(2024, 10, 27, 15, tzinfo=dt.timezone.utc)
    keys = ["made_at", "contract_name", "number"]
    cut = forecasts(log.where(F.col("timestamp") <= F.lit(until)))
    both = whole.merge(cut, on=keys, suffixes=("", "_cut"))
    both = both[both.made_at <= until.replace(tzinfo=None)]
    assert len(both) and (both.predicted_bikes - both.predicted_bikes_cut).abs().max() < 0.002


def test_forecast_without_a_morning_is_the_present_number(spark):
    noon = jobs.NOON
    messages = log_df(spark, [message(0, noon, [station(1, bikes=7, last_update=ms(noon))])])
    readings = availability.plausible_station_readings(messages, ["available_bikes"])
    found = forecast.bike_forecasts(
        availability.availability_timeline(readings, "2024-10-27", values=("available_bikes",)), noon).collect()
    assert len(found) == 66 and {r.predicted_bikes for r in found} == {7.0}


def facts(spark, profiles):
    """Made-up facts: each station has the same bikes, of ten docks, in every hour given."""
    return spark.createDataFrame(
        [("a", n, h, 10, bikes) for n, (bikes, hours) in enumerate(profiles) for h in range(hours)],
        "contract_name string, number int, hour int, bike_stands int, mean_available_bikes int")


def test_few_profiles_form_a_cluster_each(spark):
    found = {r.number: r for r in forecast.profile_clusters(facts(spark, [(1, 24), (1, 24), (5, 24), (5, 23)])).collect()}
    assert found[0].cluster == found[1].cluster != found[2].cluster
    assert found[3].cluster is None and found[3].distance is None
    assert [found[n].distance for n in range(3)] == pytest.approx([0, 0, 0])


def test_each_profile_is_nearest_to_the_mean_of_its_cluster(spark):
    levels = [0, 0, 1, 3, 3, 4, 6, 7, 9, 10, 10]
    found = forecast.profile_clusters(facts(spark, [(b, 24) for b in levels])).collect()
    members = defaultdict(list)
    for r in found:
        members[r.cluster].append(levels[r.number] / 10)
    means = {c: sum(m) / len(m) for c, m in members.items()}
    assert len(means) == 4
    for r in found:
        away = {c: abs(levels[r.number] / 10 - m) * math.sqrt(24) for c, m in means.items()}
        assert r.distance == pytest.approx(away[r.cluster], abs=1e-6)
        assert r.distance <= 1.01 * min(away.values()) + 1e-6


def test_refresh_adds_stations_of_known_cities_once(spark, tmp_path):
    # Made-up feed: station 1 is in the table, 2 is new, 3 has a place of the wrong type, 9 is in an unknown city.
    place = {"lat": 50, "lng": 4.5}
    log = log_df(spark, [message(0, at(0), [
        station(1, name="other", address="other", position=place), station(2, name="two", address="old", last_update=1),
        station(2, name="two", address="new", position=place, last_update=2),
        station(3, name="three", address=5, position={"lat": "50", "lng": 4.5}), station(9, city="nowhere")])])
    table = spark.createDataFrame([("bruxelles", 1, "one", "here", 1.0, 2.0)],
                                  "city string, number int, name string, address string, latitude double, longitude double")
    files = spark.createDataFrame([("bruxelles",)], "city string")
    expected = Counter([("bruxelles", 1, "one", "here", 1.0, 2.0, "catalog"), ("bruxelles", 2, "two", "new", 50.0, 4.5, "feed"),
                        ("bruxelles", 3, "three", None, None, 4.5, "feed")])
    for run in ("first", "second"):
        path = str(tmp_path / run)
        catalog_load.refresh_catalog(table, log, files, path)
        table = spark.read.parquet(path)
        assert rows(table) == expected
