"""Catalog history and as-of lookup against plain Python, over whole tables and made-up deliveries."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from dockflow.operators.validity import as_of, catalog_history
from dockflow.plans.catalog_load import catalog_history_job, facts_as_of_job
from dockflow.session import read_table


def plain_history(files):
    """Spans by city and number from (city, delivered_at, body) rows."""
    deliveries = defaultdict(lambda: defaultdict(list))
    for city, at, body in files:
        deliveries[city][at] += [s for s in json.loads(body.lstrip("\ufeff")) if isinstance(s, dict)]
    out = []
    for city, by_time in deliveries.items():
        open_spans = {}
        for at in sorted(by_time):
            times = Counter(s.get("number") for s in by_time[at])
            now = {s["number"]: tuple(s.get(f) for f in ("name", "address", "latitude", "longitude"))
                   for s in by_time[at] if s.get("number") is not None and times[s["number"]] == 1}
            for number, (entry, since) in list(open_spans.items()):
                if now.get(number) != entry:
                    out.append((city, number, *entry, since, at))
                    del open_spans[number]
            for number, entry in now.items():
                open_spans.setdefault(number, (entry, at))
        out += [(city, number, *entry, since, None) for number, (entry, since) in open_spans.items()]
    return out


def rows(df):
    return Counter(tuple(r) for r in df.collect())


HISTORY = ["city", "number", "name", "address", "latitude", "longitude", "valid_from", "valid_to"]


def test_history_and_facts_agree_with_plain_python(spark, root):
    files = read_table(spark, root, "catalog_deliveries").select("city", "delivered_at", "body").collect()
    history = plain_history([tuple(f) for f in files if f.body and f.city])
    assert rows(catalog_history_job(spark, root).select(*HISTORY)) == Counter(history)
    spans = defaultdict(list)
    for city, number, *entry, since, until in history:
        spans[city, number].append((since, until, (*entry, since)))
    expected = Counter()
    for fact in read_table(spark, root, "bike_hours").collect():
        found = (None,) * 5
        if None not in (fact.date, fact.contract_name, fact.number, fact.hour) and 0 <= fact.hour < 24:
            at = dt.datetime.combine(fact.date, dt.time(fact.hour))
            for since, until, entry in spans[fact.contract_name, fact.number]:
                if since <= at and (until is None or until > at):
                    found = entry
        expected[(*fact, *found)] += 1
    assert rows(facts_as_of_job(spark, root)) == expected


def test_gaps_changes_and_empty_deliveries(spark):
    def station(number, name):
        return {"number": number, "name": name, "address": None, "latitude": 1.0, "longitude": 2.0}

    days = [[station(1, "A"), station(2, "B")], [station(1, "A"), station(2, "b")], [], [station(1, "A"), station(2, "b"), station(2, "b")],
            [station(1, "A"), station(2, "b")]]
    files = spark.createDataFrame(
        [("x", dt.datetime(2024, 1, 1 + i, 6), json.dumps(d)) for i, d in enumerate(days)], "city string, delivered_at timestamp, body string")
    history = catalog_history(files)
    found = sorted((r.number, r["name"], r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())
    assert found == sorted([(1, "A", 1, 3), (1, "A", 4, None), (2, "B", 1, 2), (2, "b", 2, 3), (2, "b", 5, None)], key=lambda r: r[:3])
    day = dt.date(2024, 1, 2)
    facts = spark.createDataFrame(
        [(1, day, "x", 2, 5), (2, day, "x", 2, 6), (2, day, "x", 2, 6), (3, day, "x", 2, 24), (4, None, "x", 2, 6), (5, day, "X", 2, 6)],
        "id int, date date, contract_name string, number int, hour int")
    names = sorted((r.id, r["name"]) for r in as_of(facts, history).collect() if r["name"])
    assert names == [(1, "B"), (2, "b"), (2, "b")]
    assert as_of(facts, history).count() == 6
