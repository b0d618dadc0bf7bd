"""Fixed schemas of the log, the feed elements, the catalog and the fact table.

Schemas are applied on read and never inferred from the feed: undeclared JSON
fields are ignored and absent ones become null.
"""

from pyspark.sql import types as T

# Columns of one log record, as a Kafka source delivers them.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# The ten station fields read by the live stream (last_update in epoch ms).
READING_FIELDS = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("banking", T.BooleanType()),
        T.StructField("bonus", T.BooleanType()),
        T.StructField("bike_stands", T.IntegerType()),
        T.StructField("available_bike_stands", T.IntegerType()),
        T.StructField("available_bikes", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_update", T.LongType()),
    ]
)

# The narrower seven-field schema of the daily batch job.
BATCH_READING_FIELDS = T.StructType(
    [
        f
        for f in READING_FIELDS.fields
        if f.name not in ("name", "banking", "bonus")
    ]
)


def reading_fields(*names: str) -> T.StructType:
    """The named fields of a reading, in the feed's order."""
    return T.StructType([f for f in READING_FIELDS.fields if f.name in names])


# What the feed tells of a station itself, for stations that the catalog lacks.
FEED_STATION_FIELDS = T.StructType(
    [READING_FIELDS[name] for name in ("number", "contract_name", "name", "last_update")]
    + [
        T.StructField("address", T.StringType()),
        T.StructField("position", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])),
    ]
)

# Position of a reading in the log; together with the fields it orders readings.
READING_POSITION = ["timestamp", "partition", "offset", "pos"]

# A reading is newer when this tuple is greater, compared left to right, null lowest.
NEWEST_ORDER = ["last_update", "timestamp", "partition", "offset", "pos"]

# One object of a city catalog file.
CATALOG_FIELDS = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

STATIONS_SCHEMA = T.StructType([T.StructField("city", T.StringType())] + CATALOG_FIELDS.fields)
STATION_KEY = ["city", "number"]

FACT_KEY = ["date", "contract_name", "number", "hour"]
FACT_MEASURES = ["bike_stands", "mean_available_bikes", "mean_available_stands"]
FACTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("bike_stands", T.IntegerType()),
        T.StructField("mean_available_bikes", T.IntegerType()),
        T.StructField("mean_available_stands", T.IntegerType()),
    ]
)

# The live snapshot: the stream's readings with the message time, no position.
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampType())]
    + [
        T.StructField(f.name, T.TimestampType() if f.name == "last_update" else f.dataType)
        for f in READING_FIELDS.fields
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# Widths of the row store's bounded string columns.
STATION_WIDTHS = {"city": 20, "name": 10, "address": 100}

DEFAULT_CITY = "bruxelles"
DEFAULT_CITIES = ("bruxelles", "namur")
