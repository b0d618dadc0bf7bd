"""Each Spark query against its DuckDB SQL statement over the same tables."""

from __future__ import annotations

import json

import duckdb
import numpy as np
import pandas as pd
import pytest

import model
from dockflow.plans import cards, catalog_load, duckdb_sql, log_jobs, streams, views

TABLES = ("snapshot_log", "catalog_files", "station_lists", "bike_hours")
JSON_TEXT_COLUMNS = {"element", "elements"}


def spark_query(name):
    for module in (views, catalog_load, cards, log_jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def canonical_json(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(canonical_json(x) for x in v)
    return json.dumps(json.loads(v), sort_keys=True)


@pytest.mark.parametrize("name", sorted(duckdb_sql.SQL_BY_QUERY))
def test_query_matches_its_duckdb_sql(spark, root, name):
    expected = run_sql(root, duckdb_sql.SQL_BY_QUERY[name])
    actual = spark_query(name)(spark, root).toPandas()
    for frame in (expected, actual):
        for c in JSON_TEXT_COLUMNS & set(frame.columns):
            frame[c] = frame[c].map(canonical_json)
    ok, msg = model.frame_equal(actual, expected)
    assert ok, msg
