"""Declared schemas of every input and output table.

Nothing is inferred: JSON bodies are parsed against these structures, files
are read back with them, and empty results still carry them.
"""

from pyspark.sql import types as T

SENSOR = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_name", T.StringType()),
])
SENSORS = T.ArrayType(SENSOR)

CATALOG = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("sensors", SENSORS),
])

WATCHLIST = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("City", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("sensors", SENSORS),
])

READINGS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("datetime_utc", T.StringType()),
    T.StructField("datetime_local", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
READING_COLUMNS = [f.name for f in READINGS.fields]

HISTORY = T.StructType(READINGS.fields + [T.StructField("run_id", T.StringType())])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

ALERT_LIMITS = T.StructType([
    T.StructField("parameter", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

# The fields of a paged location listing body that the catalog reads.
# meta.found and meta.limit are read as text because some responses send
# numbers as strings; they are cast with try_cast afterwards.
PAGE_LOCATION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sensors", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]))),
])
PAGE_BODY = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("found", T.StringType()),
        T.StructField("limit", T.StringType()),
    ])),
    T.StructField("results", T.ArrayType(PAGE_LOCATION)),
    T.StructField("_corrupt_record", T.StringType()),
])

# The fields of a per-location "latest" body that the readings job reads.
MEASUREMENT = T.StructType([
    T.StructField("datetime", T.StructType([
        T.StructField("utc", T.StringType()),
        T.StructField("local", T.StringType()),
    ])),
    T.StructField("value", T.DoubleType()),
    T.StructField("sensorsId", T.LongType()),
    T.StructField("locationsId", T.LongType()),
])
LATEST_BODY = T.StructType([
    T.StructField("results", T.ArrayType(MEASUREMENT)),
    T.StructField("_corrupt_record", T.StringType()),
])

# Raw response tables as archived by the fetchers.
LOCATION_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("crawl_id", T.StringType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("page", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
LATEST_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
