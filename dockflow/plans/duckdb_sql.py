"""DuckDB SQL that states what the report queries return, for the tests.

Each constant states, over the raw tables (``snapshot_log``, ``catalog_files``,
``station_lists``, ``bike_hours``), what one query of :mod:`dockflow.plans`
returns. They are an independent statement of the rules, used by the tests to
check the Spark jobs; they are not used to run anything.

DuckDB has no lenient UTF-8 decoder, so ``DECODED_VALUE`` rebuilds one: the
bytes are written as hex tokens, every well-formed UTF-8 sequence is kept and
every maximal ill-formed subsequence becomes one U+FFFD (``EF BF BD``).
"""

from __future__ import annotations

_CONT = "[89AB][0-9A-F] "
# Well-formed UTF-8 sequences as hex tokens (Unicode Table 3-7).
_WELL_FORMED = "|".join([
    "[0-7][0-9A-F] ",
    "(?:C[2-9A-F]|D[0-9A-F]) " + _CONT,
    "E0 [AB][0-9A-F] " + _CONT,
    "(?:E[1-9A-C]|E[EF]) " + _CONT + _CONT,
    "ED [89][0-9A-F] " + _CONT,
    "F0 [9AB][0-9A-F] " + _CONT + _CONT,
    "F[1-3] " + _CONT + _CONT + _CONT,
    "F4 8[0-9A-F] " + _CONT + _CONT,
])
# Maximal ill-formed subsequences: truncated prefixes, longest first, else one byte.
_ILL_FORMED = "|".join([
    "F0 [9AB][0-9A-F] " + _CONT,
    "F[1-3] " + _CONT + _CONT,
    "F4 8[0-9A-F] " + _CONT,
    "E0 [AB][0-9A-F] ",
    "(?:E[1-9A-C]|E[EF]) " + _CONT,
    "ED [89][0-9A-F] ",
    "F0 [9AB][0-9A-F] ",
    "F[1-3] " + _CONT,
    "F4 8[0-9A-F] ",
    "[0-9A-F][0-9A-F] ",
])


def decoded(col: str) -> str:
    """DuckDB expression: the binary column ``col`` as UTF-8 text with U+FFFD repairs."""
    spaced = f"regexp_replace(hex({col}), '(..)', '\\1 ', 'g')"
    marked = f"regexp_replace({spaced}, '({_WELL_FORMED})|({_ILL_FORMED})', '\\1<\\2>', 'g')"
    repaired = f"regexp_replace({marked}, '<[^<>]+>', 'EF BF BD ', 'g')"
    return f"decode(unhex(replace(replace({repaired}, '<>', ''), ' ', '')))"


def _int(field: str, sql_type: str = "INTEGER") -> str:
    return (
        f"CASE WHEN json_type(element, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(element, '$.{field}') AS {sql_type}) END AS {field}"
    )


def _str(field: str) -> str:
    return f"CASE WHEN json_type(element, '$.{field}') = 'VARCHAR' THEN json_extract_string(element, '$.{field}') END AS {field}"


def _bool(field: str) -> str:
    return (
        f"CASE WHEN json_type(element, '$.{field}') = 'BOOLEAN' "
        f"THEN json_extract_string(element, '$.{field}') = 'true' END AS {field}"
    )


# Messages with decoded text, and the JSON array elements when the text is one array.
MESSAGES_CTE = f"""
messages AS (
  SELECT "partition", "offset", "timestamp", key, value, {decoded('key')} AS city,
         {decoded('value')} AS text
  FROM snapshot_log
),
arrays AS (
  SELECT *,
         CASE WHEN json_valid(text) AND json_type(text) = 'ARRAY'
              THEN CAST(json_extract(text, '$[*]') AS VARCHAR[]) END AS elements
  FROM messages
),
elements AS (
  SELECT "timestamp", "partition", "offset", key, city,
         unnest(generate_series(0, len(elements) - 1)) AS pos, unnest(elements) AS element
  FROM arrays WHERE len(elements) > 0
)"""

READINGS_CTE = MESSAGES_CTE + f""",
readings AS (
  SELECT "timestamp", "partition", "offset", CAST(pos AS INTEGER) AS pos,
         {_int('number')}, {_str('contract_name')}, {_str('name')}, {_bool('banking')}, {_bool('bonus')},
         {_int('bike_stands')}, {_int('available_bike_stands')}, {_int('available_bikes')}, {_str('status')},
         CASE WHEN json_type(element, '$.last_update') IN ('BIGINT', 'UBIGINT')
              THEN timezone('UTC', epoch_ms(CAST(json_extract_string(element, '$.last_update') AS BIGINT))) END
           AS last_update,
         key, city
  FROM elements
)"""

READING_COLUMNS = (
    '"timestamp", "partition", "offset", pos, number, contract_name, name, banking, bonus, bike_stands, '
    "available_bike_stands, available_bikes, status, last_update"
)
NEWEST_FIRST = 'last_update DESC NULLS LAST, "timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC'


TS = '"timestamp"'


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


def _local(ts: str, tz: str) -> str:
    return f"timezone('{tz}', {ts})"


DECODE_PAYLOAD = f"""SELECT "partition", "offset", {decoded('value')} AS text FROM snapshot_log"""

PARSE_JSON_ARRAY = f"""WITH {MESSAGES_CTE}
SELECT "partition", "offset", elements FROM arrays"""

EXPLODE_SNAPSHOT = f"""WITH {MESSAGES_CTE}
SELECT "timestamp", "partition", "offset", CAST(pos AS INTEGER) AS pos, element FROM elements"""

PARSE_READINGS = f"""WITH {READINGS_CTE}
SELECT {READING_COLUMNS} FROM readings"""

DATE_AND_HOUR_UTC = f"""WITH {READINGS_CTE}
SELECT "partition", "offset", pos, last_update,
       CAST({_utc('last_update')} AS DATE) AS date, CAST(hour({_utc('last_update')}) AS INTEGER) AS hour
FROM readings"""

DATE_AND_HOUR_LOCAL = f"""WITH {READINGS_CTE}
SELECT "partition", "offset", pos, last_update,
       CAST({_local('last_update', 'Europe/Brussels')} AS DATE) AS date,
       CAST(hour({_local('last_update', 'Europe/Brussels')}) AS INTEGER) AS hour
FROM readings"""

STATUS_FLAGS = f"""WITH {READINGS_CTE}
SELECT "partition", "offset", pos, coalesce(status = 'OPEN', false) AS is_open,
       coalesce(banking, false) AS has_banking, coalesce(bonus, false) AS has_bonus
FROM readings"""


def _rollup(where: str, tz: str = "UTC", ingest_day: bool = False) -> str:
    local = _utc("last_update") if tz == "UTC" else _local("last_update", tz)
    day = f"CAST({_utc(TS)} AS DATE) AS ingest_day, " if ingest_day else ""
    day_key = "ingest_day, " if ingest_day else ""
    return f"""WITH {READINGS_CTE},
dated AS (
  SELECT {day}CAST({local} AS DATE) AS date, contract_name, number, CAST(hour({local}) AS INTEGER) AS hour,
         bike_stands, available_bikes, available_bike_stands
  FROM readings WHERE {where}
)
SELECT {day_key}date, contract_name, number, hour, max(bike_stands) AS bike_stands,
       CAST(trunc(sum(available_bikes) / count(available_bikes)) AS INTEGER) AS mean_available_bikes,
       CAST(trunc(sum(available_bike_stands) / count(available_bike_stands)) AS INTEGER) AS mean_available_stands
FROM dated GROUP BY ALL"""


TWO_CITIES = "contract_name IN ('bruxelles', 'namur')"
HOURLY_ROLLUP = _rollup(TWO_CITIES)
HOURLY_ROLLUP_ALL_CITIES = _rollup("contract_name IS NOT NULL")
HOURLY_ROLLUP_LOCAL_TIME = _rollup(TWO_CITIES, tz="Europe/Brussels")
MULTI_DAY_ROLLUP = _rollup(TWO_CITIES, ingest_day=True)

STATION_EMPTY_FULL_HOURS = f"""WITH {READINGS_CTE}
SELECT CAST({_utc('last_update')} AS DATE) AS date, contract_name, number,
       CAST(hour({_utc('last_update')}) AS INTEGER) AS hour, count(*) AS readings,
       count(available_bikes) AS known_bikes, count(*) FILTER (WHERE available_bikes = 0) AS empty,
       count(available_bike_stands) AS known_stands, count(*) FILTER (WHERE available_bike_stands = 0) AS full
FROM readings WHERE {TWO_CITIES}
GROUP BY ALL"""

CITY_HOURLY_AVAILABILITY = f"""WITH facts AS ({HOURLY_ROLLUP})
SELECT date, contract_name, hour, count(number) AS stations, sum(bike_stands) AS capacity,
       sum(mean_available_bikes) AS bikes, sum(mean_available_stands) AS free_docks
FROM facts GROUP BY date, contract_name, hour"""

STATION_HOURLY_PROFILE = f"""WITH facts AS ({HOURLY_ROLLUP_LOCAL_TIME})
SELECT contract_name, number, hour, count(*) AS days, min(mean_available_bikes) AS min_bikes,
       avg(mean_available_bikes) AS avg_bikes, max(mean_available_bikes) AS max_bikes,
       avg(mean_available_stands) AS avg_free_docks
FROM facts WHERE date IS NOT NULL AND number IS NOT NULL AND hour IS NOT NULL
GROUP BY contract_name, number, hour"""

_WINDOW_START = "timezone('UTC', make_timestamp(epoch_us(\"timestamp\") - epoch_us(\"timestamp\") % 10000000))"

LATEST_PER_WINDOW = f"""WITH {READINGS_CTE},
ranked AS (
  SELECT {_WINDOW_START} AS window_start, {READING_COLUMNS},
         row_number() OVER (PARTITION BY contract_name, number, {_WINDOW_START} ORDER BY {NEWEST_FIRST}) AS rn
  FROM readings WHERE contract_name IS NOT NULL
)
SELECT window_start, {READING_COLUMNS} FROM ranked WHERE rn = 1"""

_BRUSSELS_LATEST = f"""WITH {READINGS_CTE},
ranked AS (
  SELECT {_WINDOW_START} AS window_start, {READING_COLUMNS},
         row_number() OVER (PARTITION BY contract_name, number, {_WINDOW_START} ORDER BY {NEWEST_FIRST}) AS rn
  FROM readings WHERE contract_name = 'bruxelles'
),
newest AS (SELECT * FROM ranked WHERE rn = 1)"""

GROUPED_MAP_PER_WINDOW = _BRUSSELS_LATEST + f"""
SELECT {READING_COLUMNS} FROM newest"""

_SNAPSHOT_COLUMNS = (
    '"timestamp", number, contract_name, name, banking, bonus, bike_stands, available_bike_stands, '
    "available_bikes, status, last_update"
)
LIVE_SNAPSHOT_JOB = _BRUSSELS_LATEST + f"""
SELECT {_SNAPSHOT_COLUMNS} FROM newest"""
SNAPSHOT_SCAN = LIVE_SNAPSHOT_JOB

WINDOWED_LATEST_UPDATE_MODE = _BRUSSELS_LATEST + f"""
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, {_SNAPSHOT_COLUMNS} FROM newest"""

WINDOWED_LATEST_STREAM_JOB = _BRUSSELS_LATEST + f"""
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, {_SNAPSHOT_COLUMNS} FROM newest
WHERE window_start + INTERVAL 10 SECOND <= (SELECT max("timestamp") FROM readings WHERE contract_name = 'bruxelles')"""

CURRENT_BY_STATION = f"""WITH {READINGS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contract_name, number ORDER BY {NEWEST_FIRST}) AS rn
  FROM readings WHERE contract_name IS NOT NULL AND number IS NOT NULL
)
SELECT contract_name, number, "timestamp", "partition", "offset", pos, name, banking, bonus, bike_stands,
       available_bike_stands, available_bikes, status, last_update
FROM ranked WHERE rn = 1"""

_VIEW_VALUES = ["number", "banking", "bonus", "bike_stands", "available_bike_stands", "available_bikes", "status",
                "last_update", '"timestamp"']


def _current_by_name(where: str, select: str) -> str:
    firsts = ",\n         ".join(
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY contract_name, name ORDER BY {NEWEST_FIRST} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {c}"
        for c in _VIEW_VALUES
    )
    return f"""WITH {READINGS_CTE},
view AS (
  SELECT DISTINCT contract_name, name,
         {firsts}
  FROM readings WHERE {where}
)
SELECT {select} FROM view"""


CURRENT_BY_NAME = _current_by_name(
    "contract_name IS NOT NULL AND name IS NOT NULL",
    'contract_name, name, number, banking, bonus, bike_stands, available_bike_stands, available_bikes, status, '
    'last_update, "timestamp"',
)
LIVE_STATE_STREAM_JOB = _current_by_name(
    "contract_name = 'bruxelles' AND name IS NOT NULL",
    'name, contract_name, number, banking, bonus, bike_stands, available_bike_stands, available_bikes, status, '
    'last_update, "timestamp"',
)

SORT_BY_NAME_RECENCY = f"""WITH {READINGS_CTE}
SELECT "partition", "offset", pos, name, last_update, available_bikes, available_bike_stands, status
FROM readings WHERE contract_name = 'bruxelles'
ORDER BY name ASC NULLS LAST, last_update DESC NULLS LAST"""

DISTINCT_STATION_REPORTS = f"""WITH {READINGS_CTE},
ranked AS (
  SELECT *,
         min("timestamp") OVER w AS first_seen, count(*) OVER w AS times_seen,
         row_number() OVER (PARTITION BY contract_name, number, last_update
                            ORDER BY "timestamp", "partition", "offset", pos) AS rn
  FROM readings
  WHERE contract_name IS NOT NULL AND number IS NOT NULL AND last_update IS NOT NULL
  WINDOW w AS (PARTITION BY contract_name, number, last_update)
)
SELECT contract_name, number, last_update, first_seen, times_seen, name, bike_stands, available_bike_stands,
       available_bikes, status
FROM ranked WHERE rn = 1"""

STATION_ACTIVITY_SUMMARY = f"""WITH {READINGS_CTE}
SELECT contract_name, number, count(*) AS readings, count(DISTINCT last_update) AS reports,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed
FROM readings WHERE contract_name IS NOT NULL AND number IS NOT NULL
GROUP BY contract_name, number"""

STALE_STATION_REPORT = CURRENT_BY_STATION.replace(
    """SELECT contract_name, number, "timestamp", "partition", "offset", pos, name, banking, bonus, bike_stands,
       available_bike_stands, available_bikes, status, last_update
FROM ranked WHERE rn = 1""",
    """SELECT contract_name, number, last_update, "timestamp",
       epoch_ms("timestamp") - epoch_ms(last_update) AS lag_ms
FROM ranked WHERE rn = 1 AND last_update IS NOT NULL AND epoch_ms("timestamp") - epoch_ms(last_update) > 3600000""",
)

STATION_STATUS_CHANGES = f"""WITH {READINGS_CTE},
reports AS (
  SELECT contract_name, number, last_update, arg_min(status, [epoch_us("timestamp"), "partition", "offset", pos]) AS status
  FROM readings WHERE contract_name IS NOT NULL AND number IS NOT NULL AND last_update IS NOT NULL
  GROUP BY contract_name, number, last_update
),
ordered AS (
  SELECT *, lag(last_update) OVER w AS previous_update, lag(status) OVER w AS from_status
  FROM reports WINDOW w AS (PARTITION BY contract_name, number ORDER BY last_update)
)
SELECT contract_name, number, previous_update, last_update, from_status, status AS to_status
FROM ordered WHERE from_status IS NOT NULL AND status IS NOT NULL AND from_status <> status"""

STATION_STATUS_DURATIONS = f"""WITH {READINGS_CTE},
reports AS (
  SELECT contract_name, number, last_update, arg_min(status, [epoch_us("timestamp"), "partition", "offset", pos]) AS status
  FROM readings WHERE contract_name IS NOT NULL AND number IS NOT NULL AND last_update IS NOT NULL
  GROUP BY contract_name, number, last_update
),
spans AS (
  SELECT contract_name, number, lag(status) OVER w AS status,
         epoch_us(lag(last_update) OVER w) AS start_us, epoch_us(last_update) AS end_us
  FROM reports WINDOW w AS (PARTITION BY contract_name, number ORDER BY last_update)
),
pieces AS (
  SELECT contract_name, number, status, start_us, end_us,
         unnest(range(start_us // 86400000000 - (start_us % 86400000000 < 0)::BIGINT,
                      (end_us - 1) // 86400000000 - ((end_us - 1) % 86400000000 < 0)::BIGINT + 1)) AS day
  FROM spans WHERE start_us IS NOT NULL AND status IS NOT NULL
)
SELECT CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS date, contract_name, number, status,
       CAST(sum(least(end_us, (day + 1) * 86400000000) - greatest(start_us, day * 86400000000)) // 1000 AS BIGINT)
         AS duration_ms
FROM pieces GROUP BY ALL"""

STATION_EMPTY_FULL_DURATIONS = f"""WITH {READINGS_CTE},
reports AS (
  SELECT contract_name, number, last_update,
         arg_min(available_bikes, [epoch_us("timestamp"), "partition", "offset", pos]) AS bikes,
         arg_min(available_bike_stands, [epoch_us("timestamp"), "partition", "offset", pos]) AS free_docks
  FROM readings WHERE contract_name IS NOT NULL AND number IS NOT NULL AND last_update IS NOT NULL
  GROUP BY contract_name, number, last_update
),
spans AS (
  SELECT contract_name, number, lag(bikes) OVER w AS bikes, lag(free_docks) OVER w AS free_docks,
         epoch_us(lag(last_update) OVER w) AS start_us, epoch_us(last_update) AS end_us
  FROM reports WINDOW w AS (PARTITION BY contract_name, number ORDER BY last_update)
),
pieces AS (
  SELECT contract_name, number, bikes, free_docks, start_us, end_us,
         unnest(range(start_us // 86400000000 - (start_us % 86400000000 < 0)::BIGINT,
                      (end_us - 1) // 86400000000 - ((end_us - 1) % 86400000000 < 0)::BIGINT + 1)) AS day
  FROM spans WHERE start_us IS NOT NULL
),
lengths AS (
  SELECT day, contract_name, number, bikes, free_docks,
         least(end_us, (day + 1) * 86400000000) - greatest(start_us, day * 86400000000) AS us
  FROM pieces
)
SELECT CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS date, contract_name, number,
       CAST(sum(us) // 1000 AS BIGINT) AS observed_ms,
       CAST(coalesce(sum(us) FILTER (WHERE bikes = 0), 0) // 1000 AS BIGINT) AS empty_ms,
       CAST(coalesce(sum(us) FILTER (WHERE free_docks = 0), 0) // 1000 AS BIGINT) AS full_ms
FROM lengths GROUP BY ALL"""

STATION_REBALANCING_FLOWS = f"""WITH {READINGS_CTE},
reports AS (
  SELECT contract_name, number, last_update,
         arg_min(available_bikes, [epoch_us("timestamp"), "partition", "offset", pos]) AS bikes
  FROM readings WHERE contract_name IS NOT NULL AND number IS NOT NULL AND last_update IS NOT NULL
  GROUP BY contract_name, number, last_update
),
ordered AS (
  SELECT *, bikes - lag(bikes) OVER (PARTITION BY contract_name, number ORDER BY last_update) AS delta
  FROM reports WHERE bikes IS NOT NULL
)
SELECT CAST({_utc('last_update')} AS DATE) AS date, contract_name, number,
       CAST(hour({_utc('last_update')}) AS INTEGER) AS hour,
       CAST(sum(greatest(delta, 0)) AS BIGINT) AS gained, CAST(sum(greatest(-delta, 0)) AS BIGINT) AS lost,
       count(*) FILTER (WHERE delta <> 0) AS changes
FROM ordered WHERE delta IS NOT NULL
GROUP BY ALL"""

BUSIEST_STATIONS_DAILY = f"""WITH flows AS ({STATION_REBALANCING_FLOWS}),
daily AS (
  SELECT date, contract_name, number, CAST(sum(gained) AS BIGINT) AS gained, CAST(sum(lost) AS BIGINT) AS lost,
         CAST(sum(changes) AS BIGINT) AS changes
  FROM flows GROUP BY date, contract_name, number
),
ranked AS (
  SELECT *, gained + lost AS moved,
         row_number() OVER (PARTITION BY date, contract_name ORDER BY gained + lost DESC, number) AS rank
  FROM daily
)
SELECT date, contract_name, rank, number, gained, lost, moved, changes FROM ranked WHERE rank <= 10"""

DOCK_SHORTFALL_REPORT = f"""WITH {READINGS_CTE},
gaps AS (
  SELECT CAST({_utc('last_update')} AS DATE) AS date, contract_name, number,
         CAST(bike_stands AS BIGINT) - available_bikes - available_bike_stands AS gap
  FROM readings
  WHERE contract_name IS NOT NULL AND number IS NOT NULL AND bike_stands IS NOT NULL
    AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL
)
SELECT date, contract_name, number, count(*) AS readings, count(*) FILTER (WHERE gap > 0) AS short,
       count(*) FILTER (WHERE gap < 0) AS over, max(gap) FILTER (WHERE gap > 0) AS max_shortfall
FROM gaps GROUP BY date, contract_name, number
HAVING count(*) FILTER (WHERE gap <> 0) > 0"""

CONTRACT_NAME_VARIANTS = f"""WITH {READINGS_CTE}
SELECT city, contract_name, count(*) AS n
FROM readings WHERE key IS NOT NULL AND contract_name IS NOT NULL AND contract_name <> city
GROUP BY city, contract_name"""

BAD_MESSAGE_REPORT = f"""WITH {MESSAGES_CTE}
SELECT "partition", "offset", "timestamp", city,
       CASE WHEN value IS NULL THEN 'null_value' WHEN elements IS NULL THEN 'not_array' ELSE 'empty_array' END AS reason
FROM arrays WHERE elements IS NULL OR len(elements) = 0"""

BAD_ELEMENT_REPORT = f"""WITH {MESSAGES_CTE}
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, element
FROM elements WHERE json_type(element) <> 'OBJECT'"""

MESSAGES_PER_CITY_DAY = f"""WITH {MESSAGES_CTE}
SELECT CAST({_utc(TS)} AS DATE) AS ingest_day, city, count(*) AS messages,
       count(*) FILTER (WHERE elements IS NULL OR len(elements) = 0) AS unusable,
       CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS readings
FROM arrays GROUP BY ALL"""

DUPLICATE_MESSAGE_REPORT = f"""SELECT "partition", "timestamp", {decoded('key')} AS city,
       min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n
FROM snapshot_log GROUP BY "partition", key, value, "timestamp" HAVING count(*) > 1"""

LATE_MESSAGE_REPORT = """WITH seen AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM snapshot_log
)
SELECT "partition", "offset", "timestamp", epoch_ms(prior) - epoch_ms("timestamp") AS behind_ms
FROM seen WHERE "timestamp" < prior"""

POLL_GAP_REPORT = f"""WITH times AS (
  SELECT DISTINCT {decoded('key')} AS city, "timestamp" FROM snapshot_log WHERE key IS NOT NULL
),
pairs AS (
  SELECT city, lag("timestamp") OVER (PARTITION BY city ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end
  FROM times
)
SELECT city, gap_start, gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM pairs WHERE epoch_ms(gap_end) - epoch_ms(gap_start) > 30000"""

LOG_DAY_SCAN = """SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM snapshot_log
WHERE "timestamp" >= TIMESTAMPTZ '2024-10-27 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-10-28 00:00:00+00'"""

LOG_STREAM_SOURCE = """SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM snapshot_log"""

LOG_FILE_ARCHIVE_JOB = f"""SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       CAST({_utc(TS)} AS DATE) AS ingest_day
FROM snapshot_log"""

CATALOG_CTE = """catalog_elements AS (
  SELECT city, unnest(CAST(json_extract(
           CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '$[*]') AS VARCHAR[])) AS element
  FROM catalog_files
  WHERE json_valid(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)
),
catalog AS (
  SELECT city,
         CASE WHEN json_type(element, '$.number') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(element, '$.number') AS INTEGER) END AS number,
         CASE WHEN json_type(element, '$.name') = 'VARCHAR' THEN json_extract_string(element, '$.name') END AS name,
         CASE WHEN json_type(element, '$.address') = 'VARCHAR' THEN json_extract_string(element, '$.address') END AS address,
         CASE WHEN json_type(element, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(element, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN json_type(element, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(element, '$.longitude') AS DOUBLE) END AS longitude
  FROM catalog_elements WHERE json_type(element) = 'OBJECT'
)"""

CATALOG_JSON_SCAN = f"""WITH {CATALOG_CTE}
SELECT city, number, name, address, latitude, longitude FROM catalog"""

FIT_STRING_WIDTHS = f"""WITH {CATALOG_CTE}
SELECT substr(city, 1, 20) AS city, number, substr(name, 1, 10) AS name, substr(address, 1, 100) AS address,
       latitude, longitude
FROM catalog"""

PRIMARY_KEY_CHECK = f"""WITH {CATALOG_CTE}
SELECT city, number, count(*) AS n FROM catalog GROUP BY city, number
HAVING count(*) > 1 OR city IS NULL OR number IS NULL"""


def _catalog_load(cut: bool) -> str:
    cols = (
        "substr(city, 1, 20) AS city, number, substr(name, 1, 10) AS name, substr(address, 1, 100) AS address"
        if cut else "city, number, name, address"
    )
    return f"""WITH {CATALOG_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY city, number) AS n FROM catalog
            WHERE city IS NOT NULL AND number IS NOT NULL)
SELECT {cols}, latitude, longitude FROM counted WHERE n = 1"""


CATALOG_LOAD_JOB = _catalog_load(False)
CATALOG_LOAD_WITH_WIDTHS = _catalog_load(True)

STATION_LIST_SCAN = """WITH lists AS (
  SELECT path, nullif(regexp_extract(path, '(?:^|/)lists/([^/]+)/', 1), '') AS city,
         json_extract_string(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '$[*]') AS names
  FROM station_lists
)
SELECT path, city, CAST(unnest(generate_series(0, len(names) - 1)) AS INTEGER) AS pos, unnest(names) AS name
FROM lists WHERE len(names) > 0"""

CATALOG_WITHOUT_READINGS = f"""WITH {READINGS_CTE}, {CATALOG_CTE}
SELECT city, number, min(name) AS name FROM catalog c
WHERE city IS NOT NULL AND number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.contract_name = c.city AND r.number = c.number)
GROUP BY city, number"""

READINGS_WITHOUT_CATALOG = f"""WITH {READINGS_CTE}, {CATALOG_CTE}
SELECT contract_name, number, count(*) AS readings, max("timestamp") AS last_seen FROM readings r
WHERE contract_name IS NOT NULL AND number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.city = r.contract_name AND c.number = r.number)
GROUP BY contract_name, number"""

_DAY_FACTS = f"""WITH {READINGS_CTE}, {CATALOG_CTE},
dated AS (
  SELECT CAST({_utc('last_update')} AS DATE) AS date, contract_name, number,
         CAST(hour({_utc('last_update')}) AS INTEGER) AS hour, bike_stands, available_bikes, available_bike_stands
  FROM readings
  WHERE contract_name IN ('bruxelles', 'namur') AND CAST({_utc(TS)} AS DATE) = DATE '2024-10-27'
),
facts AS (
  SELECT date, contract_name, number, hour, max(bike_stands) AS bike_stands,
         CAST(trunc(sum(available_bikes) / count(available_bikes)) AS INTEGER) AS mean_available_bikes,
         CAST(trunc(sum(available_bike_stands) / count(available_bike_stands)) AS INTEGER) AS mean_available_stands
  FROM dated GROUP BY ALL
)"""

FOREIGN_KEY_CHECK = _DAY_FACTS + """
SELECT date, contract_name, number, hour FROM facts f
WHERE contract_name IS NOT NULL AND number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.city = f.contract_name AND c.number = f.number)"""

SURROGATE_ID = _DAY_FACTS + """
SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST, contract_name NULLS FIRST, number NULLS FIRST,
                                        hour NULLS FIRST) AS BIGINT) AS id,
       date, contract_name, number, hour, bike_stands, mean_available_bikes, mean_available_stands
FROM facts"""

HISTORY_LATEST_RUN = """SELECT id, date, contract_name, number, hour, bike_stands, mean_available_bikes, mean_available_stands
FROM (SELECT *, row_number() OVER (PARTITION BY date, contract_name, number, hour ORDER BY id DESC) AS rn
      FROM bike_hours) WHERE rn = 1"""

HISTORY_KEY_REPEATS = """SELECT date, contract_name, number, hour, count(*) AS n, min(id) AS min_id, max(id) AS max_id
FROM bike_hours GROUP BY date, contract_name, number, hour
HAVING count(*) > 1 OR date IS NULL OR contract_name IS NULL OR number IS NULL OR hour IS NULL"""

HISTORY_CONFLICTING_REPEATS = """SELECT date, contract_name, number, hour, sum(n) AS n, count(*) AS versions
FROM (SELECT date, contract_name, number, hour, bike_stands, mean_available_bikes, mean_available_stands,
             count(*) AS n
      FROM bike_hours GROUP BY ALL)
GROUP BY date, contract_name, number, hour HAVING count(*) > 1"""

HISTORY_ORPHANS = f"""WITH {CATALOG_CTE}
SELECT id, contract_name, number, date, hour FROM bike_hours h
WHERE contract_name IS NOT NULL AND number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.city = h.contract_name AND c.number = h.number)"""

STATION_CARD_JOB = f"""WITH {READINGS_CTE},
lists AS (
  SELECT DISTINCT nullif(regexp_extract(path, '(?:^|/)lists/([^/]+)/', 1), '') AS city, unnest(
           json_extract_string(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '$[*]')) AS name
  FROM station_lists
),
view AS (
  SELECT DISTINCT contract_name, name,
         first_value(available_bikes IGNORE NULLS) OVER w AS available_bikes,
         first_value(available_bike_stands IGNORE NULLS) OVER w AS available_bike_stands,
         first_value(status IGNORE NULLS) OVER w AS status,
         first_value(banking IGNORE NULLS) OVER w AS banking,
         first_value(bonus IGNORE NULLS) OVER w AS bonus
  FROM readings WHERE name IS NOT NULL
  WINDOW w AS (PARTITION BY contract_name, name ORDER BY {NEWEST_FIRST}
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT l.city, l.name, v.name IS NOT NULL AS found, v.available_bikes, v.available_bike_stands,
       coalesce(v.status = 'OPEN', false) AS is_open, coalesce(v.banking, false) AS has_banking,
       coalesce(v.bonus, false) AS has_bonus
FROM lists l LEFT JOIN view v ON v.contract_name = l.city AND v.name = l.name"""

# DuckDB SQL by query name.
SQL_BY_QUERY = {
    "decode_payload": DECODE_PAYLOAD,
    "parse_json_array": PARSE_JSON_ARRAY,
    "explode_snapshot": EXPLODE_SNAPSHOT,
    "parse_readings": PARSE_READINGS,
    "date_and_hour_utc": DATE_AND_HOUR_UTC,
    "date_and_hour_local": DATE_AND_HOUR_LOCAL,
    "status_flags": STATUS_FLAGS,
    "hourly_rollup": HOURLY_ROLLUP,
    "hourly_rollup_all_cities": HOURLY_ROLLUP_ALL_CITIES,
    "hourly_rollup_local_time": HOURLY_ROLLUP_LOCAL_TIME,
    "multi_day_rollup": MULTI_DAY_ROLLUP,
    "latest_per_window": LATEST_PER_WINDOW,
    "grouped_map_per_window": GROUPED_MAP_PER_WINDOW,
    "live_snapshot_job": LIVE_SNAPSHOT_JOB,
    "snapshot_scan": SNAPSHOT_SCAN,
    "windowed_latest_update_mode": WINDOWED_LATEST_UPDATE_MODE,
    "windowed_latest_stream_job": WINDOWED_LATEST_STREAM_JOB,
    "current_by_station": CURRENT_BY_STATION,
    "current_by_name": CURRENT_BY_NAME,
    "live_state_stream_job": LIVE_STATE_STREAM_JOB,
    "sort_by_name_recency": SORT_BY_NAME_RECENCY,
    "distinct_station_reports": DISTINCT_STATION_REPORTS,
    "station_activity_summary": STATION_ACTIVITY_SUMMARY,
    "stale_station_report": STALE_STATION_REPORT,
    "contract_name_variants": CONTRACT_NAME_VARIANTS,
    "bad_message_report": BAD_MESSAGE_REPORT,
    "bad_element_report": BAD_ELEMENT_REPORT,
    "messages_per_city_day": MESSAGES_PER_CITY_DAY,
    "duplicate_message_report": DUPLICATE_MESSAGE_REPORT,
    "late_message_report": LATE_MESSAGE_REPORT,
    "poll_gap_report": POLL_GAP_REPORT,
    "log_day_scan": LOG_DAY_SCAN,
    "log_stream_source": LOG_STREAM_SOURCE,
    "log_file_archive_job": LOG_FILE_ARCHIVE_JOB,
    "catalog_json_scan": CATALOG_JSON_SCAN,
    "fit_string_widths": FIT_STRING_WIDTHS,
    "primary_key_check": PRIMARY_KEY_CHECK,
    "catalog_load_job": CATALOG_LOAD_JOB,
    "catalog_load_with_widths": CATALOG_LOAD_WITH_WIDTHS,
    "station_list_scan": STATION_LIST_SCAN,
    "catalog_without_readings": CATALOG_WITHOUT_READINGS,
    "readings_without_catalog": READINGS_WITHOUT_CATALOG,
    "foreign_key_check": FOREIGN_KEY_CHECK,
    "surrogate_id": SURROGATE_ID,
    "history_latest_run": HISTORY_LATEST_RUN,
    "history_key_repeats": HISTORY_KEY_REPEATS,
    "history_conflicting_repeats": HISTORY_CONFLICTING_REPEATS,
    "history_orphans": HISTORY_ORPHANS,
    "station_card_job": STATION_CARD_JOB,
    "station_empty_full_hours": STATION_EMPTY_FULL_HOURS,
    "city_hourly_availability": CITY_HOURLY_AVAILABILITY,
    "station_status_changes": STATION_STATUS_CHANGES,
    "station_rebalancing_flows": STATION_REBALANCING_FLOWS,
    "station_status_durations": STATION_STATUS_DURATIONS,
    "station_empty_full_durations": STATION_EMPTY_FULL_DURATIONS,
    "station_hourly_profile": STATION_HOURLY_PROFILE,
    "busiest_stations_daily": BUSIEST_STATIONS_DAILY,
    "dock_shortfall_report": DOCK_SHORTFALL_REPORT,
}
