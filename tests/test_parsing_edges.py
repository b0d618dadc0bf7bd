"""Parsing, flags and time parts on hand-made messages (all rows made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from dockflow.functions.payload import decoded_text, json_array_elements, json_array_size
from dockflow.functions.timeparts import local_date, local_hour, utc_date, utc_hour
from dockflow.operators.filters import filter_contract_eq, filter_contract_in, may_mention
from dockflow.operators.lookup import status_flags
from dockflow.operators.parse import parse_readings
from dockflow.operators.reports import (
    bad_element_report,
    bad_message_report,
    implausible_time_report,
    messages_per_city_day,
    station_status_durations,
)
from dockflow.sources.catalog import catalog_json_scan
from helpers import at, log_df, message, ms, station


def test_decoding_replaces_each_maximal_bad_subsequence(spark):
    # Made-up byte strings covering lone, truncated and overlong sequences.
    cases = [b"ab\xffcd", b"\xe2\x82", b"\xe2\x82x", b"\xf0\x9f\x98", b"\xc0\xaf", b"\xed\xa0\x80",
             b"\xf4\x90\x80\x80", b"ok \xc3\xa9", b"", None]
    df = spark.createDataFrame([(c,) for c in cases], "v binary")
    got = [r[0] for r in df.select(decoded_text("v")).collect()]
    assert got == [None if c is None else c.decode("utf-8", "replace") for c in cases]


def test_array_elements_keep_exact_json_text(spark):
    texts = ['[{"a":1,"b":{"c":2}}, 7, null, "str", [1,2], true]', "[]", "[1,2", '{"a":1}', None,
             '[{"a":1,"a":2}, null, "str"]', "[1] x", ' [1]\n ']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(json_array_elements("t")).collect()]
    assert [json.loads(e) for e in got[0]] == [{"a": 1, "b": {"c": 2}}, 7, None, "str", [1, 2], True]
    assert got[1] == []
    assert got[2] is None and got[3] is None and got[4] is None
    assert [json.loads(e) for e in got[5]] == [{"a": 2}, None, "str"]
    assert got[6] is None and got[7] == ["1"]


def test_messages_that_cannot_hold_a_city_are_told_without_parsing(spark):
    # Made-up messages: the city spelled out, with escapes, in another field, as other text; bad bytes.
    values = [
        '[{"contract_name": "lyon"}, {"contract_name": "bruxelles"}]', r'[{"contract_name": "\u0062ruxelles"}]',
        '[{"contract_name": "lyon", "name": "bruxelles"}]', '[{"contract_name": "Bruxelles"}]', "[]", "bruxelles", None,
        b'[{"contract_name": "li\xffge"}]', r'[{"contract_name": "a\"\\b"}]']
    log = log_df(spark, [message(i, at(i), value) for i, value in enumerate(values)])
    for city, passed, found in (
            ("bruxelles", [0, 1, 2, 5, 8], [0, 1]), ("li\ufffdge", [1, 7, 8], [7]), ('a"\\b', [1, 8], [8])):
        some = log.where(may_mention("value", city))
        assert sorted(r["offset"] for r in some.collect()) == passed
        for messages in (log, some):
            assert sorted(r["offset"] for r in filter_contract_eq(parse_readings(messages), city).collect()) == found


def test_unusable_messages_give_no_rows_and_are_reported(spark):
    t = at(0)
    log = log_df(spark, [
        message(0, t, "[]"),
        message(1, t, '[{"number": 1, "contract_name": "bru'),
        message(2, t, '{"number": 1}'),
        message(3, t, None),
        message(4, t, [station(1, last_update=ms(t))]),
    ])
    assert parse_readings(log).count() == 1
    reasons = {r["offset"]: r["reason"] for r in bad_message_report(log).collect()}
    assert reasons == {0: "empty_array", 1: "not_array", 2: "not_array", 3: "null_value"}


def test_bad_elements_keep_their_rows_and_the_city_filter_drops_them(spark):
    t = at(0)
    value = "[" + json.dumps(station(1, last_update=ms(t))) + ", 7, null]"
    log = log_df(spark, [message(0, t, value)])
    readings = parse_readings(log)
    assert readings.count() == 3
    assert filter_contract_in(readings).count() == 1
    elements = sorted((r["pos"], r["element"]) for r in bad_element_report(log).collect())
    assert elements == [(1, "7"), (2, "null")]


def test_odd_fields_and_invalid_utf8(spark):
    t = at(0)
    odd = station(1, last_update=ms(t), extra={"nested": {"x": [1, 2]}})
    odd["available_bikes"] = "5"
    raw = json.dumps([station(2, name="002 - AB", last_update=ms(t))]).encode().replace(b"AB", b"A\xffB")
    log = log_df(spark, [message(0, t, [odd]), message(1, t, raw)])
    rows = {r["number"]: r for r in parse_readings(log).collect()}
    assert rows[1]["available_bikes"] is None and rows[1]["available_bike_stands"] == 15
    assert rows[2]["name"] == "002 - A�B"


def test_city_match_is_exact(spark):
    t = at(0)
    log = log_df(spark, [message(0, t, [station(1, city=c, last_update=ms(t)) for c in
                                        ("Bruxelles", "lyon", None, "bruxelles ", "bruxelles", "namur")])])
    kept = sorted(r["contract_name"] for r in filter_contract_in(parse_readings(log)).collect())
    assert kept == ["bruxelles", "namur"]


def test_epoch_milliseconds_are_exact(spark):
    t = at(0)
    log = log_df(spark, [message(0, t, [station(1, last_update=1704153600123)])])
    got = parse_readings(log).select(F.unix_millis("last_update")).first()[0]
    assert got == 1704153600123
    row = parse_readings(log).select(utc_date("last_update").alias("d"), utc_hour("last_update").alias("h")).first()
    assert (row["d"], row["h"]) == (dt.date(2024, 1, 2), 0)


def test_null_flags_are_false(spark):
    df = spark.createDataFrame([("OPEN", True, None), (None, None, None), ("open", False, True), ("OPEN ", None, False)],
                               "status string, banking boolean, bonus boolean")
    got = [(r["is_open"], r["has_banking"], r["has_bonus"]) for r in status_flags(df).collect()]
    assert got == [(True, True, False), (False, False, False), (False, False, True), (False, False, False)]


def test_clock_change_hours_ignore_the_session_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 10, 29, 0, 30, tzinfo=dt.timezone.utc),), (dt.datetime(2023, 10, 29, 1, 30, tzinfo=dt.timezone.utc),)],
        "ts timestamp",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r[0], r[1]) for r in df.select(local_date("ts", "Europe/Brussels"), local_hour("ts", "Europe/Brussels")).collect()]
            assert got == [(dt.date(2023, 10, 29), 2), (dt.date(2023, 10, 29), 2)]
            utc = [(r[0], r[1]) for r in df.select(utc_date("ts"), utc_hour("ts")).collect()]
            assert utc == [(dt.date(2023, 10, 29), 0), (dt.date(2023, 10, 29), 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_only_one_complete_json_array_counts(spark):
    t = at(0)
    reading = json.dumps(station(1, last_update=ms(t)))
    # Made-up texts that a lenient reader could take for an array.
    bad = ["[1] [2]", "[1],[2]", "[1]]", "[1]} x", '[1], "b": [2]', "['a']", "[NaN]", "[1,]", "", "7", '"[]"',
           "[" + reading.replace("STATION", "A\tB") + "]", "[" + reading + "] [" + reading + "]"]
    log = log_df(spark, [message(i, t, text) for i, text in enumerate(bad)] + [message(99, t, "[" + reading + "]")])
    assert [r["offset"] for r in parse_readings(log).collect()] == [99]
    assert {r["offset"]: r["reason"] for r in bad_message_report(log).collect()} == dict.fromkeys(range(len(bad)), "not_array")
    total = messages_per_city_day(log).first()
    assert (total["messages"], total["unusable"], total["readings"]) == (len(bad) + 1, len(bad), 1)


def test_string_elements_that_read_like_objects_are_no_readings(spark):
    t = at(0)
    log = log_df(spark, [
        message(0, t, json.dumps([station(1, last_update=ms(t)), '{"number": 9}'])),
        message(1, t, '["\\u007b\\"number\\": 9}"]'),
    ])
    assert sorted((r["offset"], r["pos"], r["number"]) for r in parse_readings(log).collect()) == [
        (0, 0, 1), (0, 1, None), (1, 0, None)]
    got = {(r["offset"], r["pos"]): json.loads(r["element"]) for r in bad_element_report(log).collect()}
    assert got == {(0, 1): '{"number": 9}', (1, 0): '{"number": 9}'}


def test_fields_of_another_json_type_are_null(spark):
    t = at(0)
    odd = station(1, last_update=ms(t), name=123, status=True, city={"x": 1})
    whole = station(2, last_update=ms(t)) | {"available_bikes": 5.0}
    for tail in ([], [7]):
        log = log_df(spark, [message(0, t, [odd, whole, *tail])])
        rows = {r["number"]: r for r in parse_readings(log).collect()}
        assert (rows[1]["name"], rows[1]["status"], rows[1]["contract_name"]) == (None, None, None)
        assert rows[2]["available_bikes"] is None and rows[2]["name"] == "002 - STATION"
    files = spark.createDataFrame([("p", "c", '[{"number": 1, "name": 5, "address": "a"}]')], "path string, city string, body string")
    row = catalog_json_scan(files).first()
    assert (row["number"], row["name"], row["address"]) == (1, None, "a")


def test_times_outside_the_range_of_timestamps_are_null_and_reported(spark):
    t = at(0)
    hour, month = 3_600_000, 30 * 86_400_000
    times = [ms(t) * 1_000_000, -(2**63), 0, ms(t) // 1000, ms(t) + hour, ms(t) + hour + 1, ms(t) - month, ms(t) - month - 1, None]
    log = log_df(spark, [message(0, t, [station(i, last_update=u) for i, u in enumerate(times)])])
    readings = {r["number"]: r["ms"] for r in parse_readings(log).select("number", F.unix_millis("last_update").alias("ms")).collect()}
    assert readings == {i: None if i < 2 else u for i, u in enumerate(times)}
    got = {r["number"]: (r["last_update_ms"], r["reason"]) for r in implausible_time_report(log).collect()}
    assert got == {i: (times[i], "future" if i in (0, 5) else "past") for i in (0, 1, 2, 3, 5, 7)}


def test_implausible_times_add_no_days_to_durations(spark):
    t = at(0)
    log = log_df(spark, [
        message(0, t, [station(1, last_update=0)]),
        message(1, at(60), [station(1, last_update=ms(t))]),
        message(2, at(120), [station(1, last_update=ms(at(60)))]),
        message(3, at(180), [station(1, last_update=ms(t) * 100)]),
    ])
    rows = station_status_durations(parse_readings(log)).collect()
    assert [(r["date"], r["duration_ms"]) for r in rows] == [(dt.date(2024, 1, 1), 60_000)]


def test_a_message_that_is_no_array_is_reported_with_ansi_mode_off(spark):
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        sizes = spark.createDataFrame([('{"x":1}',), ("[1,2]",), (None,)], "text string").select(json_array_size("text"))
        assert [r[0] for r in sizes.collect()] == [None, 2, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_strings_stay_strings_beside_an_object_with_a_repeated_key(spark):
    # Made-up messages: the strings read like numbers, truth values, arrays and objects.
    texts = [r'[{"a":1,"a":2},"7","{\"number\":5}"]',
             r'[{"a":1,"a":"x\"]\\"},"true",true,"[1]",[1,"s"],null,"s","a\\",7.5,"","null","{}"]']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(json_array_elements("t")).collect()]
    assert [[json.loads(e) for e in elements[1:]] for elements in got] == [json.loads(t)[1:] for t in texts]
    readings = parse_readings(log_df(spark, [message(0, at(0), texts[0])])).collect()
    assert [r.number for r in readings] == [None, None, None]
