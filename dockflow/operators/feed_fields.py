"""Which fields the feed carries, and with which types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.payload import is_json_object
from dockflow.operators.latest import ship_by_value
from dockflow.operators.parse import log_elements

TYPES = {type(None): "null", bool: "boolean", int: "integer", float: "number", str: "string", dict: "object", list: "array"}


def field_types(element: dict) -> set[tuple[str, str]]:
    """Path and type of each field of a JSON object at any depth; arrays are not entered."""
    found, objects = set(), [("", element)]
    while objects:
        prefix, fields = objects.pop()
        for name, value in fields.items():
            path = prefix + name.encode("utf-8", "replace").decode("utf-8")
            found.add((path, TYPES[type(value)]))
            if isinstance(value, dict):
                objects.append((f"{path}.", value))
    return found


def layout(element: dict) -> tuple:
    """Names and value types of a JSON object and of the objects in it; equal only if :func:`field_types` is."""
    found, objects = [], [element]
    while objects:
        fields = objects.pop()
        types = tuple(map(type, fields.values()))
        found += [tuple(fields), types]
        if dict in types:
            objects += [value for value in fields.values() if isinstance(value, dict)]
    return tuple(found)


def _count_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Only the type of a number matters, so numbers of any length are read.
    read = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=lambda _: 0.0, strict=False).decode
    for batch in batches:
        # Most elements share a few layouts, so only the first element of each layout has its fields listed.
        firsts: dict[tuple, tuple[int, dict]] = {}
        layouts = [firsts.setdefault(layout(element), (len(firsts), element))[0] for element in map(read, batch["element"])]
        times = batch["at"].groupby(layouts).agg(["size", "min", "max"])
        rows = [(*field, *seen) for (_, element), seen in zip(firsts.values(), times.itertuples(index=False))
                for field in field_types(element)]
        each = pd.DataFrame(rows, columns=["path", "type", "elements", "first", "last"])
        yield each.groupby(["path", "type"], as_index=False).agg(
            {"elements": "sum", "first": "min", "last": "max"}).astype(
            {"elements": "int64", "first": "int64", "last": "int64"})


def feed_schema(log: DataFrame) -> DataFrame:
    """Per path and type: the elements that have it, and the first and last message time.

    Paths join field names by dots. Numbers written without fraction or
    exponent are ``integer``, others ``number``. Elements that are not objects
    have no fields. Each batch is counted before the shuffle.
    """
    objects = log_elements(log).where(is_json_object("element")).select("element", F.unix_micros("timestamp").alias("at"))
    ship_by_value(field_types)
    counted = objects.mapInPandas(_count_batch, "path string, type string, elements bigint, first bigint, last bigint")
    return counted.groupBy("path", "type").agg(
        F.sum("elements").alias("elements"), F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"))
