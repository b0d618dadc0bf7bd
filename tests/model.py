"""A plain-Python model of the log, catalog and history rules, used as a test oracle.

It reads the Parquet tables with pyarrow and computes every result row by
row with the standard library and pandas, independently of Spark, so a test
can compare the two over whole small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow.parquet as pq

UTC = dt.timezone.utc
INT_FIELDS = ("number", "bike_stands", "available_bike_stands", "available_bikes")
STR_FIELDS = ("contract_name", "name", "status")
BOOL_FIELDS = ("banking", "bonus")
FIELDS = ("number", "contract_name", "name", "banking", "bonus", "bike_stands", "available_bike_stands",
          "available_bikes", "status", "last_update")


def table(root: str, name: str) -> list[dict]:
    path = os.path.join(root, name + ".parquet")
    return pq.read_table(path).to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def elements(text):
    """Top-level elements when the text is one JSON array, else None."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


def _typed(obj, name):
    v = obj.get(name) if isinstance(obj, dict) else None
    if name in INT_FIELDS:
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        return v if ok else None
    if name == "last_update":
        ok = isinstance(v, int) and not isinstance(v, bool)
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v) if ok else None
    if name in STR_FIELDS:
        return v if isinstance(v, str) else None
    if name in BOOL_FIELDS:
        return v if isinstance(v, bool) else None
    raise KeyError(name)


def naive(ts):
    """UTC instant as a naive datetime, as Spark gives it in a UTC session."""
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def readings(log: list[dict], carry_key: bool = False) -> list[dict]:
    out = []
    for m in log:
        els = elements(decode(m["value"]))
        if not els:
            continue
        for pos, e in enumerate(els):
            r = {"timestamp": naive(m["timestamp"]), "partition": m["partition"], "offset": m["offset"], "pos": pos}
            for f in FIELDS:
                r[f] = _typed(e, f)
            if carry_key:
                r["key"] = m["key"]
            out.append(r)
    return out


def newest_key(r):
    """(last_update, timestamp, partition, offset, pos) with null lowest."""
    return tuple((0, 0) if r[c] is None else (1, r[c]) for c in ("last_update", "timestamp", "partition", "offset", "pos"))


def date_hour(ts, tz="UTC"):
    if ts is None:
        return None, None
    local = ts.replace(tzinfo=UTC).astimezone(ZoneInfo(tz))
    return local.date(), local.hour


def trunc_mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    s, n = sum(vals), len(vals)
    q = abs(s) // n
    return int(q if s >= 0 else -q)


def hourly_rollup(rs, contracts=("bruxelles", "namur"), tz="UTC", extra=None):
    groups = defaultdict(list)
    for r in rs:
        if contracts is None:
            if r["contract_name"] is None:
                continue
        elif r["contract_name"] not in contracts:
            continue
        d, h = date_hour(r["last_update"], tz)
        k = ((extra(r),) if extra else ()) + (d, r["contract_name"], r["number"], h)
        groups[k].append(r)
    rows = []
    for k, g in groups.items():
        stands = [x["bike_stands"] for x in g if x["bike_stands"] is not None]
        rows.append(
            (*k, max(stands) if stands else None, trunc_mean(x["available_bikes"] for x in g),
             trunc_mean(x["available_bike_stands"] for x in g))
        )
    cols = (["ingest_day"] if extra else []) + ["date", "contract_name", "number", "hour", "bike_stands",
                                                 "mean_available_bikes", "mean_available_stands"]
    return pd.DataFrame(rows, columns=cols)


def window_start(ts, seconds=10):
    us = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us - us % (seconds * 1_000_000))


def latest_per_window(rs, city=None):
    best = {}
    for r in rs:
        if r["contract_name"] is None or (city is not None and r["contract_name"] != city):
            continue
        k = (r["contract_name"], r["number"], window_start(r["timestamp"]))
        if k not in best or newest_key(r) > newest_key(best[k]):
            best[k] = r
    rows = [{"window_start": k[2], **v} for k, v in best.items()]
    return pd.DataFrame(rows, columns=["window_start", "timestamp", "partition", "offset", "pos", *FIELDS])


def current_by_station(rs):
    best = {}
    for r in rs:
        if r["contract_name"] is None or r["number"] is None:
            continue
        k = (r["contract_name"], r["number"])
        if k not in best or newest_key(r) > newest_key(best[k]):
            best[k] = r
    cols = ["contract_name", "number", "timestamp", "partition", "offset", "pos", "name", "banking", "bonus",
            "bike_stands", "available_bike_stands", "available_bikes", "status", "last_update"]
    return pd.DataFrame([{c: v[c] for c in cols} for v in best.values()], columns=cols)


def current_by_name(rs, cols=("number", "banking", "bonus", "bike_stands", "available_bike_stands",
                              "available_bikes", "status", "last_update", "timestamp")):
    best = {}
    for r in rs:
        if r["contract_name"] is None or r["name"] is None:
            continue
        k = (r["contract_name"], r["name"])
        cur = best.setdefault(k, {})
        for c in cols:
            if r[c] is None:
                continue
            if c not in cur or newest_key(r) > cur[c][0]:
                cur[c] = (newest_key(r), r[c])
    rows = [{"contract_name": k[0], "name": k[1], **{c: (v[c][1] if c in v else None) for c in cols}}
            for k, v in best.items()]
    return pd.DataFrame(rows, columns=["contract_name", "name", *cols])


def catalog(root: str) -> list[dict]:
    out = []
    for f in table(root, "catalog_files"):
        body = f["body"]
        if body.startswith("\ufeff"):
            body = body[1:]
        els = elements(body) or []
        for e in els:
            if not isinstance(e, dict):
                continue
            row = {"city": f["city"]}
            for name, kind in (("number", int), ("name", str), ("address", str), ("latitude", float),
                               ("longitude", float)):
                v = e.get(name)
                if kind is int:
                    v = v if isinstance(v, int) and not isinstance(v, bool) else None
                elif kind is float:
                    v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                else:
                    v = v if isinstance(v, str) else None
                row[name] = v
            out.append(row)
    return out


def station_lists(root: str) -> list[dict]:
    out = []
    for f in table(root, "station_lists"):
        parts = f["path"].split("/")
        city = parts[parts.index("lists") + 1] if "lists" in parts else None
        for pos, name in enumerate(json.loads(f["body"].lstrip("\ufeff"))):
            out.append({"path": f["path"], "city": city, "pos": pos, "name": name})
    return out


def frame_equal(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> tuple[bool, str]:
    """Compare two frames as bags of rows (or in order), null equal to null."""
    if list(actual.columns) != list(expected.columns):
        return False, f"columns {list(actual.columns)} != {list(expected.columns)}"

    def norm(df):
        rows = []
        for rec in df.astype(object).itertuples(index=False):
            vals = []
            for v in rec:
                if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
                    vals.append(None)
                elif isinstance(v, (pd.Timestamp, dt.datetime)):
                    t = pd.Timestamp(v)
                    if t.tzinfo is not None:
                        t = t.tz_convert("UTC").tz_localize(None)
                    vals.append(t.to_pydatetime())
                elif isinstance(v, (bytes, bytearray, memoryview)):
                    vals.append(bytes(v))
                else:
                    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
                        v = v.item()
                    if isinstance(v, float) and v.is_integer():
                        v = int(v)
                    vals.append(v)
            rows.append(tuple(vals))
        return rows if ordered else sorted(rows, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))

    a, e = norm(actual), norm(expected)
    if a == e:
        return True, ""
    missing = [r for r in e if r not in a][:3]
    extra = [r for r in a if r not in e][:3]
    return False, f"{len(a)} vs {len(e)} rows; missing {missing}; extra {extra}"
