"""Fields of the feed against plain Python, over whole tables and made-up messages."""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

from dockflow.operators import feed_fields
from dockflow.operators.feed_fields import feed_schema
from dockflow.plans import views
from helpers import at, log_df, message

NAMES = {"NoneType": "null", "bool": "boolean", "int": "integer", "float": "number", "str": "string", "dict": "object",
         "list": "array"}


def paths(value, above=()):
    for name, inner in value.items():
        yield ".".join([*above, name]), NAMES[type(inner).__name__]
        if isinstance(inner, dict):
            yield from paths(inner, (*above, name))


def test_fields_of_a_whole_log(spark, root):
    seen = defaultdict(list)
    for r in views.explode_snapshot(spark, root).collect():
        element = json.loads(r.element)
        if isinstance(element, dict):
            for key in set(paths(element)):
                seen[key].append(r.timestamp)
    expected = {(*key, len(times), min(times), max(times)) for key, times in seen.items()}
    assert expected and {tuple(r) for r in views.feed_schema_report(spark, root).collect()} == expected


def test_types_depth_and_elements_without_fields(spark):
    # Made-up messages: a number with and without a fraction, nested fields, a path that two fields share.
    records = [
        message(0, at(0), '[{"n": 1, "p": {"q": {"r": null}}, "p.q": {}}, 7, "{\\"x\\": 1}", [{"y": 1}], {}]'),
        message(1, at(9), '[{"n": 1.0, "N": true, "a": [{"z": 1}], "": ""}, {"n": 2e3}, {"n": %s}]' % ("9" * 40)),
        message(2, at(20), "no list"), message(3, at(30), None)]
    found = {(r.path, r.type): (r.elements, r.first_seen.second, r.last_seen.second) for r in feed_schema(log_df(spark, records)).collect()}
    assert found == {
        ("n", "integer"): (2, 0, 9), ("n", "number"): (2, 9, 9), ("p", "object"): (1, 0, 0), ("p.q", "object"): (1, 0, 0),
        ("p.q.r", "null"): (1, 0, 0), ("N", "boolean"): (1, 9, 9), ("a", "array"): (1, 9, 9), ("", "string"): (1, 9, 9)}


def test_an_empty_log_has_no_fields(spark):
    assert feed_schema(log_df(spark, [])).count() == 0


def test_fields_are_listed_once_for_elements_of_the_same_layout(monkeypatch):
    # Made-up elements: two of one layout, then the same names with other types, nested otherwise, in another order.
    elements = ['{"a": 1, "b": {"c": 2}}', '{"a": 5, "b": {"c": 7}}', '{"a": 1, "b": {"c": "2"}}', '{"a": {"c": 2}, "b": 1}',
                '{"b": {"c": 2}, "a": 1}', "{}"]
    listed = []
    monkeypatch.setattr(feed_fields, "field_types", lambda element, plain=feed_fields.field_types: listed.append(element) or plain(element))
    (counted,) = feed_fields._count_batch([pd.DataFrame({"element": elements, "at": [4, 9, 3, 8, 5, 1]})])
    assert len(listed) == 5
    assert set(counted.itertuples(index=False, name=None)) == {
        ("a", "integer", 4, 3, 9), ("a", "object", 1, 8, 8), ("a.c", "integer", 1, 8, 8), ("b", "integer", 1, 8, 8),
        ("b", "object", 4, 3, 9), ("b.c", "integer", 3, 4, 9), ("b.c", "string", 1, 3, 3)}
