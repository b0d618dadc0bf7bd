"""Whole-table results of the report queries against the plain-Python model."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

import model
from dockflow.plans import cards, views


@pytest.fixture(scope="module")
def tables(root):
    log = model.table(root, "snapshot_log")
    return {
        "log": log,
        "readings": model.readings(log, carry_key=True),
        "catalog": model.catalog(root),
        "history": model.table(root, "bike_hours"),
        "lists": model.station_lists(root),
    }


def check(actual_df, expected: pd.DataFrame, ordered: bool = False):
    actual = actual_df.toPandas()
    ok, msg = model.frame_equal(actual, expected[list(actual.columns)] if set(actual.columns) == set(expected.columns) else expected, ordered)
    assert ok, msg


def cols(rows, names):
    return pd.DataFrame([{c: r[c] for c in names} for r in rows], columns=names)


def test_parse_readings(spark, root, tables):
    names = ["timestamp", "partition", "offset", "pos", *model.FIELDS]
    check(views.parse_readings(spark, root), cols(tables["readings"], names))


def test_hourly_rollups(spark, root, tables):
    rs = tables["readings"]
    check(views.hourly_rollup(spark, root), model.hourly_rollup(rs))
    check(views.hourly_rollup_all_cities(spark, root), model.hourly_rollup(rs, contracts=None))
    check(views.hourly_rollup_local_time(spark, root), model.hourly_rollup(rs, tz="Europe/Brussels"))
    check(views.multi_day_rollup(spark, root), model.hourly_rollup(rs, extra=lambda r: r["timestamp"].date()))


def test_dates_and_hours(spark, root, tables):
    rows = []
    for r in tables["readings"]:
        d, h = model.date_hour(r["last_update"], "Europe/Brussels")
        rows.append({"partition": r["partition"], "offset": r["offset"], "pos": r["pos"],
                     "last_update": r["last_update"], "date": d, "hour": h})
    check(views.date_and_hour_local(spark, root), pd.DataFrame(rows))


def test_newest_readings(spark, root, tables):
    rs = tables["readings"]
    check(views.latest_per_window(spark, root), model.latest_per_window(rs))
    check(views.current_by_station(spark, root), model.current_by_station(rs))
    check(views.current_by_name(spark, root), model.current_by_name(rs))
    expected = model.latest_per_window(rs, city="bruxelles").drop(columns=["window_start"])
    check(views.grouped_map_per_window(spark, root), expected)


def test_sort_by_name_recency_order(spark, root, tables):
    got = views.sort_by_name_recency(spark, root).toPandas()
    keys = list(zip(got["name"], got["last_update"]))
    def rank(k):
        name, lu = k
        return (name is None, name or "", -(pd.Timestamp(lu).value) if lu is not None and lu == lu else float("inf"))
    assert [rank(k) for k in keys] == sorted(rank(k) for k in keys)
    expected = [r for r in tables["readings"] if r["contract_name"] == "bruxelles"]
    assert len(got) == len(expected)


def test_distinct_reports_and_activity(spark, root, tables):
    groups = defaultdict(list)
    for r in tables["readings"]:
        if r["contract_name"] is not None and r["number"] is not None and r["last_update"] is not None:
            groups[(r["contract_name"], r["number"], r["last_update"])].append(r)
    rows = []
    for k, g in groups.items():
        first = min(g, key=lambda r: (r["timestamp"], r["partition"], r["offset"], r["pos"]))
        rows.append({"contract_name": k[0], "number": k[1], "last_update": k[2], "first_seen": first["timestamp"],
                     "times_seen": len(g), **{c: first[c] for c in ("name", "bike_stands", "available_bike_stands", "available_bikes", "status")}})
    check(views.distinct_station_reports(spark, root), pd.DataFrame(rows))

    per = defaultdict(list)
    for r in tables["readings"]:
        if r["contract_name"] is not None and r["number"] is not None:
            per[(r["contract_name"], r["number"])].append(r)
    rows = [{"contract_name": k[0], "number": k[1], "readings": len(g),
             "reports": len({r["last_update"] for r in g if r["last_update"] is not None}),
             "first_seen": min(r["timestamp"] for r in g), "last_seen": max(r["timestamp"] for r in g),
             "closed": sum(r["status"] == "CLOSED" for r in g)} for k, g in per.items()]
    check(views.station_activity_summary(spark, root), pd.DataFrame(rows))


def test_message_reports(spark, root, tables):
    bad, elems, per_day = [], [], defaultdict(lambda: [0, 0, 0])
    for m in tables["log"]:
        text = model.decode(m["value"])
        els = model.elements(text)
        reason = "null_value" if m["value"] is None else ("not_array" if els is None else ("empty_array" if not els else None))
        city = model.decode(m["key"])
        ts = model.naive(m["timestamp"])
        if reason:
            bad.append({"partition": m["partition"], "offset": m["offset"], "timestamp": ts, "city": city, "reason": reason})
        for pos, e in enumerate(els or []):
            if not isinstance(e, dict):
                elems.append({"partition": m["partition"], "offset": m["offset"], "pos": pos, "element": e})
        acc = per_day[(ts.date(), city)]
        acc[0] += 1
        acc[1] += 1 if reason else 0
        acc[2] += len(els or [])
    check(views.bad_message_report(spark, root), pd.DataFrame(bad, columns=["partition", "offset", "timestamp", "city", "reason"]))
    got = views.bad_element_report(spark, root).toPandas()
    got["element"] = got["element"].map(lambda t: model.elements("[" + t + "]")[0])
    ok, msg = model.frame_equal(got, pd.DataFrame(elems, columns=["partition", "offset", "pos", "element"]))
    assert ok, msg
    rows = [{"ingest_day": k[0], "city": k[1], "messages": v[0], "unusable": v[1], "readings": v[2]} for k, v in per_day.items()]
    check(views.messages_per_city_day(spark, root), pd.DataFrame(rows))


def test_duplicates_late_and_gaps(spark, root, tables):
    log = tables["log"]
    groups = defaultdict(list)
    for m in log:
        groups[(m["partition"], m["key"], m["value"], m["timestamp"])].append(m["offset"])
    rows = [{"partition": k[0], "timestamp": model.naive(k[3]), "city": model.decode(k[1]), "first_offset": min(v),
             "last_offset": max(v), "n": len(v)} for k, v in groups.items() if len(v) > 1]
    check(views.duplicate_message_report(spark, root), pd.DataFrame(rows, columns=list(rows[0]) if rows else
          ["partition", "timestamp", "city", "first_offset", "last_offset", "n"]))

    late = []
    by_part = defaultdict(list)
    for m in log:
        by_part[m["partition"]].append(m)
    for p, ms in by_part.items():
        seen = None
        for m in sorted(ms, key=lambda m: m["offset"]):
            ts = model.naive(m["timestamp"])
            if seen is not None and ts < seen:
                late.append({"partition": p, "offset": m["offset"], "timestamp": ts,
                             "behind_ms": (seen - ts) // dt.timedelta(milliseconds=1)})
            seen = ts if seen is None else max(seen, ts)
    check(views.late_message_report(spark, root), pd.DataFrame(late, columns=["partition", "offset", "timestamp", "behind_ms"]))

    times = defaultdict(set)
    for m in log:
        if m["key"] is not None:
            times[model.decode(m["key"])].add(model.naive(m["timestamp"]))
    gaps = []
    for city, ts in times.items():
        s = sorted(ts)
        for a, b in zip(s, s[1:]):
            ms = (b - a) // dt.timedelta(milliseconds=1)
            if ms > 30_000:
                gaps.append({"city": city, "gap_start": a, "gap_end": b, "gap_ms": ms})
    check(views.poll_gap_report(spark, root), pd.DataFrame(gaps, columns=["city", "gap_start", "gap_end", "gap_ms"]))


def test_station_reports(spark, root, tables):
    rs = tables["readings"]
    newest = model.current_by_station(rs)
    stale = newest[newest["last_update"].notna()].copy()
    stale["lag_ms"] = [(t - u) // dt.timedelta(milliseconds=1) for t, u in zip(stale["timestamp"], stale["last_update"])]
    stale = stale[stale["lag_ms"] > 3_600_000][["contract_name", "number", "last_update", "timestamp", "lag_ms"]]
    check(views.stale_station_report(spark, root), stale)

    variants = defaultdict(int)
    for r in rs:
        if r["key"] is not None and r["contract_name"] is not None:
            city = model.decode(r["key"])
            if city != r["contract_name"]:
                variants[(city, r["contract_name"])] += 1
    check(views.contract_name_variants(spark, root),
          pd.DataFrame([{"city": k[0], "contract_name": k[1], "n": v} for k, v in variants.items()], columns=["city", "contract_name", "n"]))

    keys = {(c["city"], c["number"]) for c in tables["catalog"]}
    per = defaultdict(list)
    for r in rs:
        if r["contract_name"] is not None and r["number"] is not None:
            per[(r["contract_name"], r["number"])].append(r["timestamp"])
    rows = [{"contract_name": k[0], "number": k[1], "readings": len(v), "last_seen": max(v)} for k, v in per.items() if k not in keys]
    check(views.readings_without_catalog(spark, root), pd.DataFrame(rows, columns=["contract_name", "number", "readings", "last_seen"]))

    unseen = {}
    for c in tables["catalog"]:
        k = (c["city"], c["number"])
        if None not in k and k not in per:
            unseen.setdefault(k, set()).add(c["name"])
    got = views.catalog_without_readings(spark, root).toPandas()
    assert sorted(zip(got["city"], got["number"])) == sorted(unseen)
    assert all(n in unseen[(c, k)] for c, k, n in zip(got["city"], got["number"], got["name"]))


def test_catalog_and_lists(spark, root, tables):
    cat = pd.DataFrame(tables["catalog"], columns=["city", "number", "name", "address", "latitude", "longitude"])
    check(views.catalog_json_scan(spark, root), cat)
    cut = cat.copy()
    for c, n in (("city", 20), ("name", 10), ("address", 100)):
        cut[c] = cut[c].map(lambda s, n=n: s if s is None else s[:n])
    check(views.fit_string_widths(spark, root), cut)
    counts = defaultdict(int)
    for c in tables["catalog"]:
        counts[(c["city"], c["number"])] += 1
    rows = [{"city": k[0], "number": k[1], "n": v} for k, v in counts.items() if v > 1 or None in k]
    check(views.primary_key_check(spark, root), pd.DataFrame(rows, columns=["city", "number", "n"]))
    check(views.station_list_scan(spark, root), pd.DataFrame(tables["lists"], columns=["path", "city", "pos", "name"]))


def test_history_reports(spark, root, tables):
    hist = tables["history"]
    key = lambda r: (r["date"], r["contract_name"], r["number"], r["hour"])
    groups = defaultdict(list)
    for r in hist:
        groups[key(r)].append(r)
    latest = [max(g, key=lambda r: r["id"]) for g in groups.values()]
    check(views.history_latest_run(spark, root), pd.DataFrame(latest))
    rep = [{"date": k[0], "contract_name": k[1], "number": k[2], "hour": k[3], "n": len(g),
            "min_id": min(r["id"] for r in g), "max_id": max(r["id"] for r in g)}
           for k, g in groups.items() if len(g) > 1 or None in k]
    check(views.history_key_repeats(spark, root), pd.DataFrame(rep))
    conf = []
    for k, g in groups.items():
        versions = {(r["bike_stands"], r["mean_available_bikes"], r["mean_available_stands"]) for r in g}
        if len(versions) > 1:
            conf.append({"date": k[0], "contract_name": k[1], "number": k[2], "hour": k[3], "n": len(g), "versions": len(versions)})
    check(views.history_conflicting_repeats(spark, root), pd.DataFrame(conf, columns=["date", "contract_name", "number", "hour", "n", "versions"]))
    keys = {(c["city"], c["number"]) for c in tables["catalog"]}
    orph = [{"id": r["id"], "contract_name": r["contract_name"], "number": r["number"], "date": r["date"], "hour": r["hour"]}
            for r in hist if r["contract_name"] is not None and r["number"] is not None and (r["contract_name"], r["number"]) not in keys]
    check(views.history_orphans(spark, root), pd.DataFrame(orph, columns=["id", "contract_name", "number", "date", "hour"]))


def test_day_facts_keys_and_ids(spark, root, tables):
    day = dt.date(2024, 10, 27)
    day_rows = [r for r in tables["readings"] if r["timestamp"].date() == day]
    facts = model.hourly_rollup(day_rows)
    keys = {(c["city"], c["number"]) for c in tables["catalog"]}
    is_orphan = [c is not None and n is not None and (c, n) not in keys for c, n in zip(facts["contract_name"], facts["number"])]
    orphans = facts[is_orphan][["date", "contract_name", "number", "hour"]]
    check(views.foreign_key_check(spark, root), orphans)
    with_ids = views.surrogate_id(spark, root).toPandas()
    assert sorted(with_ids["id"]) == list(range(1, len(facts) + 1))
    ok, msg = model.frame_equal(with_ids.drop(columns=["id"]), facts)
    assert ok, msg


def test_station_cards(spark, root, tables):
    current = model.current_by_name(tables["readings"])
    by_key = {(c, n): row for c, n, row in zip(current["contract_name"], current["name"], current.to_dict("records"))}
    rows = []
    for city, name in {(x["city"], x["name"]) for x in tables["lists"]}:
        cur = by_key.get((city, name))
        rows.append({"city": city, "name": name, "found": cur is not None,
                     "available_bikes": None if cur is None else cur["available_bikes"],
                     "available_bike_stands": None if cur is None else cur["available_bike_stands"],
                     "is_open": cur is not None and cur["status"] == "OPEN",
                     "has_banking": cur is not None and cur["banking"] is True,
                     "has_bonus": cur is not None and cur["bonus"] is True})
    check(cards.station_card_job(spark, root), pd.DataFrame(rows))
