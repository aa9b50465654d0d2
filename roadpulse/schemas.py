"""Explicit schemas shared by batch and streaming readers.

Every input is read with one of these schemas instead of inference, so a
malformed file or message cannot change a column's type from one run to
the next, and the Parquet reader only decodes the alert fields listed here
(nested schema pruning).
"""

from pyspark.sql import types as T

# The alert fields the jobs use, as named in the feed payload.
ALERT_FIELDS = ("type", "subType", "latitude", "longitude", "numOfThumbsUp")

ALERT = T.StructType([T.StructField(name, T.StringType()) for name in ALERT_FIELDS])

# One archived snapshot: folder columns (city, dt, hr) plus the payload.
ARCHIVE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hr", T.IntegerType()),
        T.StructField("time_stamp", T.DoubleType()),
        T.StructField("alerts", T.ArrayType(ALERT)),
    ]
)

# The JSON payload of one broker message or one line of a city file.
# Alert numbers are read as text: a JSON string gives its content and a
# JSON number the spelling as written; casting happens afterwards.
SNAPSHOT_JSON = T.StructType(
    [
        T.StructField("time_stamp", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("alerts", T.ArrayType(ALERT)),
    ]
)

# A broker message, shaped like a Kafka record without the key.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

CITY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("center_lat", T.DoubleType()),
        T.StructField("center_lng", T.DoubleType()),
        T.StructField("zone", T.StringType()),
        T.StructField("utc_offset_s", T.IntegerType()),
        T.StructField("tz_name", T.StringType()),
    ]
)

# Clean alert table, key (city, lat, lng, type).
CLEAN_COLUMNS = (
    "city",
    "lat",
    "lng",
    "type",
    "subtype",
    "numofthumbsup",
    "time_stamp",
    "datetime",
    "weekday",
)

# Live alert row, key (city, type, subtype, lat, lng).
LIVE_KEY = ("city", "type", "subtype", "lat", "lng")
LIVE_COLUMNS = LIVE_KEY + ("numofthumbsup", "event_time")

LIVE_ROW = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lng", T.FloatType()),
        T.StructField("numofthumbsup", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

CLEAN = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("numofthumbsup", T.IntegerType()),
        T.StructField("time_stamp", T.LongType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("weekday", T.StringType()),
    ]
)
