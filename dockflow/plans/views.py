"""Read-only reports over a folder of tables.

Every function here takes ``(spark, root)``: ``root`` is a folder holding the
tables ``snapshot_log``, ``catalog_files``, ``station_lists`` and
``bike_hours`` as Parquet. Each returns a lazy DataFrame over the whole
tables; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.flags import is_open, is_true
from dockflow.functions.payload import decoded_text
from dockflow.functions.timeparts import local_date, local_hour, utc_date, utc_hour
from dockflow.operators import history as hist
from dockflow.operators import integrity, latest, reports, rollup
from dockflow.operators.catalog import fit_string_widths as _fit_widths
from dockflow.operators.feed_fields import feed_schema
from dockflow.operators.filters import filter_contract_eq, may_mention
from dockflow.operators.ids import fact_ids
from dockflow.operators.parse import log_elements
from dockflow.operators.parse import parse_json_array as _split
from dockflow.operators.parse import parse_readings as _parse
from dockflow.schemas import BATCH_READING_FIELDS
from dockflow.session import read_table, saved, table_path
from dockflow.sources.catalog import catalog_json_scan as _catalog_scan
from dockflow.sources.catalog import station_list_scan as _list_scan
from dockflow.sources.log import log_day_scan as _day_scan
from dockflow.sources.log import read_log

LOCAL_TZ = "Europe/Brussels"
REPORT_DAY = "2024-10-27"


def log(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, table_path(root, "snapshot_log"))


def readings(spark: SparkSession, root: str, carry=()) -> DataFrame:
    return _parse(log(spark, root), carry=carry)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return _catalog_scan(read_table(spark, root, "catalog_files"))


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_hours")


# Parsing steps -----------------------------------------------------------


def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each message's bytes as valid UTF-8 text; bad bytes become U+FFFD instead of failing."""
    return log(spark, root).select("partition", "offset", decoded_text("value").alias("text"))


def parse_json_array(spark: SparkSession, root: str) -> DataFrame:
    """Each message split into the JSON texts of its top-level array elements; null unless one array."""
    text = log(spark, root).select("partition", "offset", decoded_text("value").alias("text"))
    return _split(text, "text", "elements").select("partition", "offset", "elements")


def explode_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per array element of every usable message, with its message time and 0-based position."""
    return log_elements(log(spark, root)).select("timestamp", "partition", "offset", "pos", "element")


def parse_readings(spark: SparkSession, root: str) -> DataFrame:
    """The whole log as typed station readings, one per array element; malformed input never fails."""
    return readings(spark, root)


def date_and_hour_utc(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's UTC date and hour of day (0-23) of its station update time."""
    r = readings(spark, root)
    return r.select(
        "partition", "offset", "pos", "last_update",
        utc_date("last_update").alias("date"), utc_hour("last_update").alias("hour"),
    )


def date_and_hour_local(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's Europe/Brussels date and hour of day, correct across clock changes."""
    r = readings(spark, root)
    return r.select(
        "partition", "offset", "pos", "last_update",
        local_date("last_update", LOCAL_TZ).alias("date"), local_hour("last_update", LOCAL_TZ).alias("hour"),
    )


def status_flags(spark: SparkSession, root: str) -> DataFrame:
    """Open, banking and bonus flags of each reading, a missing value counting as false."""
    r = readings(spark, root)
    return r.select(
        "partition", "offset", "pos",
        is_open("status").alias("is_open"), is_true("banking").alias("has_banking"), is_true("bonus").alias("has_bonus"),
    )


def log_day_scan(spark: SparkSession, root: str) -> DataFrame:
    """The log messages of one UTC calendar day, bounded by message time, as the daily job reads them."""
    return _day_scan(log(spark, root), REPORT_DAY, "UTC")


# Rollups -----------------------------------------------------------------


def fact_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with only the seven fields the hourly facts need."""
    return _parse(log(spark, root), BATCH_READING_FIELDS)


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly capacity and truncated mean bikes and free docks per Brussels and Namur station, whole log."""
    return rollup.hourly_rollup(fact_readings(spark, root))


def hourly_rollup_all_cities(spark: SparkSession, root: str) -> DataFrame:
    """The hourly rollup for every city in the log."""
    return rollup.hourly_rollup(fact_readings(spark, root), contracts=None)


def hourly_rollup_local_time(spark: SparkSession, root: str) -> DataFrame:
    """The Brussels and Namur hourly rollup by Europe/Brussels wall-clock date and hour."""
    return rollup.hourly_rollup(fact_readings(spark, root), tz=LOCAL_TZ)


def multi_day_facts(log_df: DataFrame, contracts=("bruxelles", "namur"), tz: str = "UTC") -> DataFrame:
    """Hourly facts of every ingest day of a log, each day's messages apart."""
    r = _parse(log_df, BATCH_READING_FIELDS).withColumn("ingest_day", local_date("timestamp", tz))
    return rollup.hourly_rollup(r, contracts=contracts, tz=tz, extra_keys=("ingest_day",))


def multi_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly facts of every ingest day of the log, each day's messages kept apart as the daily job files them."""
    return multi_day_facts(log(spark, root))


def station_empty_full_hours(spark: SparkSession, root: str) -> DataFrame:
    """How often each Brussels and Namur station was empty or full, hour by hour."""
    return rollup.empty_full_counts(fact_readings(spark, root))


def city_hourly_availability(spark: SparkSession, root: str) -> DataFrame:
    """City-wide capacity, bikes and free docks per UTC hour, summed over the hourly facts."""
    return rollup.city_hourly_totals(hourly_rollup(spark, root))


def station_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical bikes and free docks of each Brussels and Namur station by local hour of day."""
    return rollup.hourly_profile(hourly_rollup_local_time(spark, root))


def day_facts(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """Hourly facts of one ingest day: the day's messages only."""
    return rollup.hourly_rollup(_parse(_day_scan(log(spark, root), day, "UTC"), BATCH_READING_FIELDS))


def surrogate_id(spark: SparkSession, root: str) -> DataFrame:
    """The report day's facts numbered 1..n, as the fact table's identity column numbers new rows."""
    return fact_ids(saved(day_facts(spark, root), "day-facts"), start=1)


# Newest readings ---------------------------------------------------------


def latest_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The whole newest reading per station and 10-second window of message time, every city."""
    r = readings(spark, root).where(F.col("contract_name").isNotNull())
    return latest.latest_per_window(r)


def grouped_map_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The newest Brussels reading per station and window through the pandas extension point."""
    # Spark moves the filter on the payload below the parsing, so messages of other cities are not parsed.
    r = readings(spark, root, carry=("value",)).where(may_mention("value", "bruxelles")).drop("value")
    return latest.grouped_map_per_window(filter_contract_eq(r, "bruxelles"), latest.newest_row_frame)


def current_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Per city and station name, the newest non-null value of each column, as the lookup page shows."""
    cols = [
        "number", "banking", "bonus", "bike_stands", "available_bike_stands", "available_bikes",
        "status", "last_update", "timestamp",
    ]
    return latest.current_by_name(readings(spark, root), ("contract_name", "name"), cols)


def current_by_station(spark: SparkSession, root: str) -> DataFrame:
    """The one newest whole reading of every station over the whole log."""
    return latest.current_by_station(readings(spark, root))


def sort_by_name_recency(spark: SparkSession, root: str) -> DataFrame:
    """Brussels readings ordered by station name, newest update first within a name."""
    r = filter_contract_eq(readings(spark, root), "bruxelles")
    return latest.sort_by_name_recency(r).select(
        "partition", "offset", "pos", "name", "last_update", "available_bikes", "available_bike_stands", "status"
    )


def distinct_station_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per station report (station and update time), with when the log first carried it."""
    return latest.distinct_station_reports(readings(spark, root))


# Log quality -------------------------------------------------------------


def bad_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages that yield no reading (null, not one JSON array, or empty), with the reason."""
    return reports.bad_message_report(log(spark, root))


def bad_element_report(spark: SparkSession, root: str) -> DataFrame:
    """Array elements that are not JSON objects and so parse to empty readings."""
    return reports.bad_element_report(log(spark, root))


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages stored more than once: same key, value and timestamp at several offsets."""
    return reports.duplicate_message_report(log(spark, root))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages stored after newer ones, with how far they lag behind what their partition had seen."""
    return reports.late_message_report(log(spark, root))


def poll_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than 30 seconds between consecutive messages of a city, signalling missed polls."""
    return reports.poll_gap_report(log(spark, root), threshold_ms=30_000)


def implausible_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings of both logs whose station clock is over an hour ahead of or 30 days behind the message."""
    logs = [read_log(spark, table_path(root, name)) for name in ("snapshot_log", "metro_log")]
    return reports.implausible_time_report(logs[0].unionByName(logs[1], allowMissingColumns=True))


def feed_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the feed carries, with its types, how many elements have it, and since and until when."""
    return feed_schema(log(spark, root))


def messages_per_city_day(spark: SparkSession, root: str) -> DataFrame:
    """Messages, unusable messages and readings per UTC ingest day and city, for volume monitoring."""
    return reports.messages_per_city_day(log(spark, root))


def stale_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose newest reading is more than an hour older than the message carrying it."""
    return reports.stale_station_report(readings(spark, root), max_lag_ms=3_600_000)


def contract_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose city field differs from the city in their message key, with counts."""
    return reports.contract_name_variants(readings(spark, root, carry=("key",)))


def station_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every OPEN/CLOSED flip between consecutive reports of a station."""
    return reports.station_status_changes(fact_readings(spark, root))


def station_rebalancing_flows(spark: SparkSession, root: str) -> DataFrame:
    """Bikes gained and lost per station and UTC hour, for seeing where bikes pile up or run out."""
    return reports.station_rebalancing_flows(fact_readings(spark, root))


def station_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time each station spent OPEN, CLOSED or in another status, per UTC date."""
    return reports.station_status_durations(fact_readings(spark, root))


def station_empty_full_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time each station was observed, empty and full, per UTC date, over every city."""
    return reports.station_empty_full_durations(fact_readings(spark, root))


def busiest_stations_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten stations of each city and UTC date that gained and lost the most bikes."""
    return reports.busiest_stations(station_rebalancing_flows(spark, root), top=10)


def dock_shortfall_report(spark: SparkSession, root: str) -> DataFrame:
    """Station days with docks out of service or impossible counts, over every city."""
    return reports.dock_shortfall(fact_readings(spark, root))


def station_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station: readings, distinct reports, first and last sighting and closed readings."""
    return reports.station_activity_summary(readings(spark, root))


# Catalog and integrity ---------------------------------------------------


def catalog_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every city catalog file read into station rows tagged with the file's city."""
    return catalog(spark, root)


def station_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """The station-name lists as one row per listed name, in list order."""
    return _list_scan(read_table(spark, root, "station_lists"))


def fit_string_widths(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows with names and addresses cut to the stations table's declared widths."""
    return _fit_widths(catalog(spark, root))


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Catalog keys (city, number) that repeat or have a null part, which a primary key rejects."""
    return integrity.primary_key_check(catalog(spark, root))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """The report day's hourly facts whose station is missing from the catalog."""
    return integrity.foreign_key_check(day_facts(spark, root), catalog(spark, root))


def readings_without_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Stations reporting in the log that the catalog lacks, with counts.

    Readings are reduced to one row per station before the anti-join, so the
    join sees stations, not readings.
    """
    r = readings(spark, root).where(F.col("contract_name").isNotNull() & F.col("number").isNotNull())
    per_station = r.groupBy("contract_name", "number").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_seen")
    )
    return integrity.orphans(per_station, catalog(spark, root))


def catalog_without_readings(spark: SparkSession, root: str) -> DataFrame:
    """Catalog stations that never appear in the log."""
    cat = catalog(spark, root).where(F.col("city").isNotNull() & F.col("number").isNotNull())
    per_key = cat.groupBy("city", "number").agg(F.min("name").alias("name"))
    seen = (
        readings(spark, root)
        .where(F.col("contract_name").isNotNull() & F.col("number").isNotNull())
        .select(F.col("contract_name").alias("city"), "number")
        .distinct()
    )
    return per_key.join(seen, ["city", "number"], "left_anti")


def history_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """The fact history reduced to the latest appended row per date, city, station and hour."""
    return hist.history_latest_run(history(spark, root))


def history_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly keys of the fact history appended more than once or with a null part."""
    return hist.history_key_repeats(history(spark, root))


def history_conflicting_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated hourly keys of the fact history whose rows disagree."""
    return hist.history_conflicting_repeats(history(spark, root))


def history_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Fact history rows whose station is missing from the catalog."""
    o = integrity.orphans(history(spark, root), catalog(spark, root))
    return o.select("id", "contract_name", "number", "date", "hour")
