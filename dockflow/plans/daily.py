"""The daily job: one day of the log to hourly station facts, and the fact history.

``daily_rollup`` reads only the day's messages (partition pruning on a file
log, timestamp bounds on Kafka), parses them with the seven-field schema,
rolls them up per hour, rejects orphan facts into a side table and replaces
the day's ``ingest_day`` partition of the fact table, so a rerun leaves one
copy of the day. Facts are keyed by the day of ingestion, never by their own
``date``: a stale station's facts are dated earlier and must not wipe the
earlier day's partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.history import replace_keys
from dockflow.operators.ids import fact_ids
from dockflow.operators.integrity import orphans, without_orphans
from dockflow.operators.parse import parse_readings
from dockflow.operators.rollup import hourly_rollup
from dockflow.schemas import BATCH_READING_FIELDS, DEFAULT_CITIES, FACT_KEY, FACTS_SCHEMA
from dockflow.session import read_table, run_dir, saved, shared_dir, table_path
from dockflow.sources.catalog import catalog_json_scan
from dockflow.sources.log import log_day_scan, read_log
from dockflow.sources.sinks import append, overwrite_day, overwrite_partitions, replace_table

FACT_COLUMNS = [f.name for f in FACTS_SCHEMA.fields]
DAILY_COLUMNS = ["id", "ingest_day", *FACT_COLUMNS[1:]]
# Ids of one ingest day start at (days since epoch) * 2**32 + 1, so days never collide.
DAY_ID_STRIDE = 1 << 32


def day_facts(
    log: DataFrame, day: str | dt.date, tz: str = "UTC", contracts: Iterable[str] | None = DEFAULT_CITIES
) -> DataFrame:
    """Hourly facts of the messages of one day in ``tz``, dated and houred in ``tz``."""
    readings = parse_readings(log_day_scan(log, day, tz), BATCH_READING_FIELDS)
    return hourly_rollup(readings, contracts=contracts, tz=tz)


def daily_rollup(
    log: DataFrame,
    stations: DataFrame,
    facts_path: str,
    rejects_path: str,
    day: str | dt.date,
    tz: str = "UTC",
    contracts: Iterable[str] | None = DEFAULT_CITIES,
) -> DataFrame:
    """Run the daily job for ``day`` and return the day's stored facts.

    The facts are stored once (they are small next to the log) and
    both outputs are written from that copy, so the log is read once and a
    lost executor does not make the two outputs disagree.
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    facts = saved(day_facts(log, d, tz, contracts), "day-facts")
    overwrite_day(orphans(facts, stations), rejects_path, "ingest_day", d)

    start = (d - dt.date(1970, 1, 1)).days * DAY_ID_STRIDE + 1
    kept = fact_ids(without_orphans(facts, stations), start=start)
    overwrite_day(kept.select(*FACT_COLUMNS), facts_path, "ingest_day", d)
    stored = facts_read(kept.sparkSession, facts_path)
    return stored.where(F.col("ingest_day") == F.lit(d))


DAILY_SCHEMA = T.StructType(FACTS_SCHEMA.fields + [T.StructField("ingest_day", T.DateType())])


def facts_read(spark: SparkSession, facts_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(facts_path).select(*DAILY_COLUMNS)


def history_read(spark: SparkSession, history_path: str) -> DataFrame:
    """Read a history table; the declared schema also types a ``date`` partition column."""
    return spark.read.schema(FACTS_SCHEMA).parquet(history_path).select(*FACT_COLUMNS)


def _inputs(spark: SparkSession, root: str):
    log = read_log(spark, table_path(root, "snapshot_log"))
    stations = catalog_json_scan(read_table(spark, root, "catalog_files"))
    return log, stations


def daily_rollup_job(spark: SparkSession, root: str, day: str = "2024-10-27", tz: str = "UTC") -> DataFrame:
    """Daily facts of one UTC day for Brussels and Namur, orphans rejected."""
    log, stations = _inputs(spark, root)
    out = run_dir(spark, "daily_rollup")
    return daily_rollup(log, stations, f"{out}/bikes", f"{out}/bike_rejects", day, tz)


def daily_rollup_local_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily job for a Europe/Brussels day: local bounds, local dates and hours."""
    return daily_rollup_job(spark, root, "2024-10-27", "Europe/Brussels")


# The appended history ----------------------------------------------------


def _next_id(history: DataFrame) -> int:
    top = history.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def append_facts(spark: SparkSession, history_path: str, facts: DataFrame) -> DataFrame:
    """Append facts with new ids above every existing id; return the appended rows.

    A plain append, as an identity column does: appending twice stores the
    facts twice. Existing rows and ids are untouched.
    """
    shared_dir(spark)
    start = _next_id(history_read(spark, history_path))
    new_rows = fact_ids(facts.select(*FACT_KEY, "bike_stands", "mean_available_bikes", "mean_available_stands"), start)
    append(new_rows.select(*FACT_COLUMNS), history_path)
    return history_read(spark, history_path).where(F.col("id") >= F.lit(start))


def upsert_facts(spark: SparkSession, history_path: str, facts: DataFrame) -> DataFrame:
    """Merge facts into a history table partitioned by ``date``.

    For every hour key present in ``facts`` (null-safe), all stored rows of
    the key are replaced by the one fact row with a new id above every
    existing id. Only the dates the facts touch are rewritten; rows of other
    keys keep their ids. The merged rows are checkpointed before the rewrite,
    so the job never reads a partition it is replacing.
    """
    shared_dir(spark)
    history = history_read(spark, history_path)
    start = _next_id(history)
    facts = facts.select(*FACT_KEY, "bike_stands", "mean_available_bikes", "mean_available_stands").checkpoint()
    # The dates a day's facts touch: the day itself and the dates of stale stations.
    dates = [r[0] for r in facts.select("date").distinct().collect()]
    known = [d for d in dates if d is not None]
    cond = F.col("date").isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        cond = cond | F.col("date").isNull()
    touched = history.where(cond)
    merged = replace_keys(touched, facts).unionByName(fact_ids(facts, start).select(*FACT_COLUMNS))
    merged = merged.checkpoint()
    overwrite_partitions(merged, history_path, ["date"])
    return history_read(spark, history_path)


def _history_copy(spark: SparkSession, root: str, path: str, by_date: bool) -> None:
    history = read_table(spark, root, "bike_hours").select(*FACT_COLUMNS)
    if by_date:
        overwrite_partitions(history, path, ["date"])
    else:
        replace_table(history, path)


def _accepted_day_facts(spark: SparkSession, root: str, day: str) -> DataFrame:
    log, stations = _inputs(spark, root)
    return saved(without_orphans(day_facts(log, day), stations), "accepted-facts")


def facts_append_job(spark: SparkSession, root: str, day: str = "2024-10-27") -> DataFrame:
    """Append the day's facts to a copy of ``bike_hours``; return the appended rows."""
    out = run_dir(spark, "facts_append")
    _history_copy(spark, root, f"{out}/bike_hours", by_date=False)
    return append_facts(spark, f"{out}/bike_hours", _accepted_day_facts(spark, root, day))


def history_upsert_job(spark: SparkSession, root: str, day: str = "2024-10-27") -> DataFrame:
    """Merge the day's facts into a copy of ``bike_hours``; return the whole merged table."""
    out = run_dir(spark, "history_upsert")
    _history_copy(spark, root, f"{out}/bike_hours", by_date=True)
    return upsert_facts(spark, f"{out}/bike_hours", _accepted_day_facts(spark, root, day))
