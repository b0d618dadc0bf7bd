"""Log quality and station presence reports.

These make bad or irregular input visible instead of silently lost. Ordered
scans over the log (late messages, poll gaps) are split into bounded blocks:
the log is never gathered into one task per partition or per city, even when
one partition or city holds most of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.payload import decoded_text, is_json_object, json_array_size, json_fields
from dockflow.functions.timeparts import is_utc, local_date, local_hour, utc_date
from dockflow.operators.latest import current_by_station
from dockflow.operators.parse import log_elements, parse_station_json
from dockflow.schemas import READING_FIELDS

# Rows per block of an ordered scan; a block is the largest unit one task orders.
SCAN_BLOCK_ROWS = 1 << 20
# Width of a time block for per-city scans of message times; it bounds the distinct times of a block.
SCAN_BLOCK_MS = 900_000
# How far a station's update time may lie after and before its message.
FUTURE_MS = 3_600_000
PAST_MS = 30 * 86_400_000


def message_sizes(log: DataFrame) -> DataFrame:
    """The log with ``city`` (decoded key) and ``size``, its number of array elements.

    ``size`` is null unless the message is one JSON array; elements are
    counted without being split out.
    """
    return log.withColumn("city", decoded_text("key")).withColumn(
        "size", json_array_size(decoded_text("value"))
    )


def _unusable_reason():
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("size").isNull(), F.lit("not_array"))
        .when(F.col("size") == 0, F.lit("empty_array"))
    )


def bad_message_report(log: DataFrame) -> DataFrame:
    """Messages that yield no reading, with the reason.

    ``null_value``: no value; ``empty_array``: ``[]``; ``not_array``: cut-off
    text, a bare object, anything that is not one JSON array.
    """
    m = message_sizes(log)
    return m.select("partition", "offset", "timestamp", "city", _unusable_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def bad_element_report(log: DataFrame) -> DataFrame:
    """Array elements that are not JSON objects (7, null, strings, arrays)."""
    return (
        log_elements(log)
        .where(~is_json_object("element"))
        .select("partition", "offset", "pos", "element")
    )


def messages_per_city_day(log: DataFrame) -> DataFrame:
    """Messages, unusable messages and readings per UTC ingest day and city.

    Readings are array lengths, so no element is split out or exploded.
    """
    m = message_sizes(log)
    per_msg = m.select(
        utc_date("timestamp").alias("ingest_day"),
        "city",
        F.when(_unusable_reason().isNotNull(), 1).otherwise(0).alias("_bad"),
        F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("_n"),
    )
    return per_msg.groupBy("ingest_day", "city").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_bad").cast("long").alias("unusable"),
        F.sum("_n").cast("long").alias("readings"),
    )


def duplicate_message_report(log: DataFrame) -> DataFrame:
    """Messages stored more than once: same partition, key, value and timestamp.

    The value is grouped through its SHA-256 digest plus length, so the
    shuffle carries 40 bytes per message instead of the whole payload.
    """
    keyed = log.select(
        "partition",
        "key",
        "timestamp",
        "offset",
        F.unhex(F.sha2("value", 256)).alias("_digest"),
        F.octet_length("value").alias("_len"),
        F.col("value").isNull().alias("_null"),
    )
    groups = keyed.groupBy("partition", "key", "timestamp", "_digest", "_len", "_null").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n"),
    )
    return groups.where(F.col("n") > 1).select(
        "partition", "timestamp", decoded_text("key").alias("city"), "first_offset", "last_offset", "n"
    )


def late_message_report(log: DataFrame, block_rows: int = SCAN_BLOCK_ROWS) -> DataFrame:
    """Messages whose timestamp is below the greatest timestamp of earlier offsets.

    A running maximum by offset, computed in blocks of offsets: each block
    takes the maximum of all earlier blocks (a small table of block maxima)
    and its own running maximum.
    """
    b = F.floor(F.col("offset") / F.lit(int(block_rows))).cast("long")
    rows = log.select("partition", "offset", "timestamp").withColumn("_block", b)
    block_max = rows.groupBy("partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    before_w = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = block_max.select("partition", "_block", F.max("_bmax").over(before_w).alias("_prev_blocks"))
    in_w = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_prev_rows", F.max("timestamp").over(in_w))
    joined = within.join(prior_blocks, ["partition", "_block"], "left")
    seen = F.greatest(F.col("_prev_rows"), F.col("_prev_blocks"))
    return joined.where(F.col("timestamp") < seen).select(
        "partition",
        "offset",
        "timestamp",
        (F.unix_millis(seen) - F.unix_millis("timestamp")).alias("behind_ms"),
    )


def poll_gap_report(log: DataFrame, threshold_ms: int = 30_000, block_ms: int = SCAN_BLOCK_MS) -> DataFrame:
    """Gaps longer than ``threshold_ms`` between consecutive distinct message times per city.

    Repeated times are reduced before the first shuffle. Times are then split
    into blocks, which hold at most one time per millisecond; a block's first
    time is compared with the last time of the city's previous non-empty block.
    """
    times = (
        log.where(F.col("key").isNotNull())
        .select(decoded_text("key").alias("city"), "timestamp")
        .withColumn("_block", F.floor(F.unix_millis("timestamp") / F.lit(int(block_ms))).cast("long"))
        .distinct()
    )
    blocks = times.groupBy("city", "_block").agg(F.max("timestamp").alias("_bmax"))
    prev_block = blocks.select(
        "city", "_block", F.lag("_bmax").over(Window.partitionBy("city").orderBy("_block")).alias("_prev_block")
    )
    in_w = Window.partitionBy("city", "_block").orderBy("timestamp")
    within = times.withColumn("_prev_row", F.lag("timestamp").over(in_w))
    joined = within.join(prev_block, ["city", "_block"], "left")
    prev = F.coalesce(F.col("_prev_row"), F.col("_prev_block"))
    gap = F.unix_millis("timestamp") - F.unix_millis(prev)
    return joined.where(prev.isNotNull() & (gap > F.lit(int(threshold_ms)))).select(
        "city", prev.alias("gap_start"), F.col("timestamp").alias("gap_end"), gap.alias("gap_ms")
    )


def stale_station_report(readings: DataFrame, max_lag_ms: int = 3_600_000) -> DataFrame:
    """Stations whose newest reading is older than its message by more than ``max_lag_ms``."""
    newest = current_by_station(readings)
    lag = F.unix_millis("timestamp") - F.unix_millis("last_update")
    return newest.where(F.col("last_update").isNotNull() & (lag > F.lit(int(max_lag_ms)))).select(
        "contract_name", "number", "last_update", "timestamp", lag.alias("lag_ms")
    )


def contract_name_variants(readings_with_key: DataFrame) -> DataFrame:
    """Readings whose city field differs byte-wise from their message's key."""
    r = readings_with_key.where(F.col("key").isNotNull()).withColumn("city", decoded_text("key"))
    return (
        r.where(F.col("contract_name").isNotNull() & (F.col("contract_name") != F.col("city")))
        .groupBy("city", "contract_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def station_activity_summary(readings: DataFrame) -> DataFrame:
    """Per station: readings, distinct reports, first and last sighting, closed readings.

    Distinct reports are counted in two aggregation steps (per station and
    report, then per station), which both reduce repeats on the map side.
    """
    known = readings.where(F.col("contract_name").isNotNull() & F.col("number").isNotNull())
    per_report = known.groupBy("contract_name", "number", "last_update").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.sum(F.when(F.col("status") == "CLOSED", 1).otherwise(0)).alias("_closed"),
    )
    return per_report.groupBy("contract_name", "number").agg(
        F.sum("_n").cast("long").alias("readings"),
        F.count("last_update").alias("reports"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.sum("_closed").cast("long").alias("closed"),
    )


def station_reports(readings: DataFrame, values=("status", "available_bikes")) -> DataFrame:
    """Distinct reports ``(contract_name, number, last_update)`` with values of their earliest reading."""
    known = readings.where(
        F.col("contract_name").isNotNull() & F.col("number").isNotNull() & F.col("last_update").isNotNull()
    )
    earliest = F.struct("timestamp", "partition", "offset", "pos")
    firsts = known.groupBy("contract_name", "number", "last_update").agg(
        F.min_by(F.struct(*values), earliest).alias("_v")
    )
    return firsts.select("contract_name", "number", "last_update", "_v.*")


def with_previous_report(reports: DataFrame, values=("status", "available_bikes")) -> DataFrame:
    """Add ``previous_update`` and ``previous_<value>`` from each station's previous report.

    Reports are ordered per station by ``last_update`` in day blocks: inside
    a day the previous report comes from a window, and a day's first report
    takes the last report of the station's previous day from a small table
    of day summaries. No station is ever gathered whole into one task.
    """
    station = ["contract_name", "number"]
    dated = reports.withColumn("_day", utc_date("last_update"))
    days = dated.groupBy(*station, "_day").agg(
        F.max("last_update").alias("_day_last_at"),
        *[F.max_by(v, "last_update").alias(f"_day_last_{v}") for v in values],
    )
    day_w = Window.partitionBy(*station).orderBy("_day")
    prev_day = days.select(
        *station, "_day",
        F.lag("_day_last_at").over(day_w).alias("_prev_day_at"),
        *[F.lag(f"_day_last_{v}").over(day_w).alias(f"_prev_day_{v}") for v in values],
    )
    in_w = Window.partitionBy(*station, "_day").orderBy("last_update")
    within = dated.withColumn("_prev_at", F.lag("last_update").over(in_w))
    for v in values:
        within = within.withColumn(f"_prev_{v}", F.lag(v).over(in_w))
    joined = within.join(prev_day, [*station, "_day"], "left")
    first_of_day = F.col("_prev_at").isNull()
    out = joined.withColumn("previous_update", F.when(first_of_day, F.col("_prev_day_at")).otherwise(F.col("_prev_at")))
    for v in values:
        out = out.withColumn(
            f"previous_{v}", F.when(first_of_day, F.col(f"_prev_day_{v}")).otherwise(F.col(f"_prev_{v}"))
        )
    return out.select(*reports.columns, "previous_update", *[f"previous_{v}" for v in values])


def station_status_changes(readings: DataFrame) -> DataFrame:
    """Reports where a station's status differs from its previous report's status.

    Reports are the distinct ``(contract_name, number, last_update)`` of the
    readings, each with the status of its earliest reading. Only changes
    between two known statuses are listed.
    """
    paired = with_previous_report(station_reports(readings, ("status",)), ("status",))
    changed = (
        F.col("previous_update").isNotNull() & F.col("previous_status").isNotNull() & F.col("status").isNotNull()
        & (F.col("previous_status") != F.col("status"))
    )
    return paired.where(changed).select(
        "contract_name", "number", "previous_update", "last_update",
        F.col("previous_status").alias("from_status"), F.col("status").alias("to_status"),
    )


def station_rebalancing_flows(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Bikes gained and lost per station and hour, between consecutive distinct reports.

    Each report with a known bike count is compared with the station's
    previous report that has one; a rise counts as bikes gained and a fall as
    bikes lost, in the date and hour of the later report. ``changes`` counts
    the reports whose count moved.
    """
    reports = station_reports(readings, ("available_bikes",)).where(F.col("available_bikes").isNotNull())
    paired = with_previous_report(reports, ("available_bikes",)).where(F.col("previous_update").isNotNull())
    delta = F.col("available_bikes") - F.col("previous_available_bikes")
    dated = paired.withColumn("_delta", delta).withColumn("date", local_date("last_update", tz)).withColumn(
        "hour", local_hour("last_update", tz)
    )
    return dated.groupBy("date", "contract_name", "number", "hour").agg(
        F.sum(F.greatest(F.col("_delta"), F.lit(0))).cast("long").alias("gained"),
        F.sum(F.greatest(-F.col("_delta"), F.lit(0))).cast("long").alias("lost"),
        F.count(F.when(F.col("_delta") != 0, 1)).alias("changes"),
    )


def busiest_stations(flows: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` stations of each city and date with the most bikes moved.

    ``flows`` are the hourly rows of :func:`station_rebalancing_flows`; a
    station's day sums them, and ``moved`` is bikes gained plus bikes lost.
    Ties go to the lower station number, so each city and date lists at most
    ``top`` rows ranked 1, 2, ... The ranking groups hold one row per station
    of a city, and Spark keeps only the leading ``top`` rows of each group in
    every task before the rows are shuffled to rank.
    """
    daily = flows.groupBy("date", "contract_name", "number").agg(
        F.sum("gained").alias("gained"),
        F.sum("lost").alias("lost"),
        F.sum("changes").alias("changes"),
    )
    moved = daily.withColumn("moved", F.col("gained") + F.col("lost"))
    w = Window.partitionBy("date", "contract_name").orderBy(F.desc("moved"), F.asc("number"))
    ranked = moved.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(top))
    return ranked.select("date", "contract_name", "rank", "number", "gained", "lost", "moved", "changes")


def dock_shortfall(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Station days whose bikes and free docks do not add up to the capacity.

    For readings that carry ``bike_stands``, ``available_bikes`` and
    ``available_bike_stands``, the shortfall is capacity minus bikes minus
    free docks: docks that neither hold a bike nor take one, that is, out of
    service. Per station and date of ``last_update`` in ``tz``: ``readings``
    counts those readings, ``short`` the ones with a shortfall, ``over`` the
    ones with more bikes and free docks than docks (counts that cannot both
    be right), and ``max_shortfall`` is the largest shortfall seen. Only
    station days with a short or over reading are listed; every reading
    counts, repeated snapshots included, as in the hourly facts.
    """
    counts = ("contract_name", "number", "bike_stands", "available_bikes", "available_bike_stands")
    known = readings
    for c in counts:
        known = known.where(F.col(c).isNotNull())
    gap = (
        F.col("bike_stands").cast("long") - F.col("available_bikes").cast("long")
        - F.col("available_bike_stands").cast("long")
    )
    dated = known.select("contract_name", "number", gap.alias("_gap"), local_date("last_update", tz).alias("date"))
    grouped = dated.groupBy("date", "contract_name", "number").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_gap") > 0, 1)).alias("short"),
        F.count(F.when(F.col("_gap") < 0, 1)).alias("over"),
        F.max(F.when(F.col("_gap") > 0, F.col("_gap"))).alias("max_shortfall"),
    )
    return grouped.where((F.col("short") > 0) | (F.col("over") > 0))


DAY_MICROS = 86_400_000_000


def _cut_at_midnight(spans: DataFrame, keep, tz: str = "UTC") -> DataFrame:
    """Cut spans ``[_start, _end)`` (epoch microseconds) into day pieces of ``tz``.

    Output: ``date``, the ``keep`` columns and ``_micros``, the length of the
    piece. A span yields one row per local day it touches. Days are taken on
    the wall clock of ``tz`` and their bounds turned back into instants, so a
    piece measures elapsed time: a day that ends summer time holds 25 hours.
    """
    def wall(micros):
        if is_utc(tz):
            return micros
        return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), tz))

    def instant(day):
        midnight = day * F.lit(DAY_MICROS)
        if is_utc(tz):
            return midnight
        return F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(midnight), tz))

    first_day = F.floor(wall(F.col("_start")) / F.lit(DAY_MICROS))
    last_day = F.floor(wall(F.col("_end") - 1) / F.lit(DAY_MICROS))
    pieces = spans.select("*", F.explode(F.sequence(first_day, last_day)).alias("_day"))
    day_start, day_end = instant(F.col("_day")), instant(F.col("_day") + 1)
    length = F.least(F.col("_end"), day_end) - F.greatest(F.col("_start"), day_start)
    return pieces.select(F.date_from_unix_date(F.col("_day").cast("int")).alias("date"), *keep, length.alias("_micros"))


def implausible_time(update_ms, sent_ms):
    """``future`` or ``past`` if a station's clock is plainly wrong, else null.

    A report cannot be updated over an hour after its message was sent, and
    one over 30 days old says nothing about the station any more.
    """
    return F.when(update_ms > sent_ms + FUTURE_MS, "future").when(update_ms < sent_ms - PAST_MS, "past")


def implausible_time_report(log: DataFrame) -> DataFrame:
    """Readings with an implausible ``last_update``, with the time as their message gives it.

    Any 64-bit integer is judged, also one outside a timestamp's range.
    """
    station = T.StructType([READING_FIELDS["contract_name"], READING_FIELDS["number"]])
    elements = log_elements(log, ["topic"]).withColumn(
        "last_update_ms", json_fields("element", T.StructType([T.StructField("last_update", T.LongType())]))["last_update"])
    times = parse_station_json(elements, "element", station)
    return times.withColumn("reason", implausible_time(F.col("last_update_ms"), F.unix_millis("timestamp"))).where(
        "reason is not null").select(
        "topic", "partition", "offset", "pos", "timestamp", "contract_name", "number", "last_update_ms", "reason")


def with_plausible_time(readings: DataFrame) -> DataFrame:
    """Readings without those that :func:`implausible_time_report` lists."""
    reason = implausible_time(F.unix_millis("last_update"), F.unix_millis("timestamp"))
    return readings.where(reason.isNull())


def _report_spans(readings: DataFrame, values) -> DataFrame:
    """Spans between consecutive distinct reports of each station, whose times are plausible.

    Each span runs from a report's ``last_update`` to the station's next
    report and carries the earlier report's ``values``. The span after a
    station's newest report has no known end and is left out.
    """
    paired = with_previous_report(station_reports(with_plausible_time(readings), values), values)
    return paired.where(F.col("previous_update").isNotNull()).select(
        "contract_name", "number", *[F.col(f"previous_{v}").alias(v) for v in values],
        F.unix_micros("previous_update").alias("_start"), F.unix_micros("last_update").alias("_end"),
    )


def station_status_durations(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Milliseconds each station spent in each status, per date in ``tz``.

    A station's status holds from one of its distinct reports (its
    ``last_update``) until its next report. Each such span is cut at the
    midnights of ``tz`` and every piece adds its length to the date and
    status it covers, so a station closed from 22:00 to 02:00 gets two hours
    on each day. The span after a station's newest report has no known end
    and is not counted, nor is time after a report without a status. Reports with
    an implausible time (see :func:`implausible_time_report`) are left out. Spans
    come from the day-block pairing of :func:`with_previous_report`, and a
    span yields one row per day it touches, so no station is gathered into
    one task.
    """
    spans = _report_spans(readings, ("status",)).where(F.col("status").isNotNull())
    pieces = _cut_at_midnight(spans, ["contract_name", "number", "status"], tz)
    return pieces.groupBy("date", "contract_name", "number", "status").agg(
        F.expr("sum(_micros) DIV 1000").alias("duration_ms")
    )


def station_empty_full_durations(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Milliseconds each station was observed, empty and full, per date in ``tz``.

    Spans run between consecutive distinct reports as in
    :func:`station_status_durations` and are cut at the midnights of ``tz``.
    A span counts as empty when its report had no bike and as full when it
    had no free dock; ``observed_ms`` is the time of all spans, so a span
    whose report lacks a count adds to it but to neither of the others.
    """
    values = ("available_bikes", "available_bike_stands")
    spans = _report_spans(readings, values)
    pieces = _cut_at_midnight(spans, ["contract_name", "number", *values], tz)
    return pieces.groupBy("date", "contract_name", "number").agg(
        F.expr("sum(_micros) DIV 1000").alias("observed_ms"),
        F.expr("coalesce(sum(CASE WHEN available_bikes = 0 THEN _micros END) DIV 1000, 0)").alias("empty_ms"),
        F.expr("coalesce(sum(CASE WHEN available_bike_stands = 0 THEN _micros END) DIV 1000, 0)").alias("full_ms"),
    )
