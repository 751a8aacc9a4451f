"""Declared schemas of the landed survey tables.

Every reader applies these instead of inferring types, so a file with a
drifted type fails loudly instead of changing results.
"""

from pyspark.sql import types as T

CAPTURE = "capture_id"

PACKETS = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("packet_id", T.LongType()),
    T.StructField("ts_sec", T.LongType()),
    T.StructField("sourcemac", T.StringType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("signal", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("alt", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
])

DEVICES = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("devmac", T.StringType()),
    T.StructField("device", T.BinaryType()),
])

TELEMETRY = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("msg_type", T.StringType()),
    T.StructField("lat", T.IntegerType()),
    T.StructField("lon", T.IntegerType()),
    T.StructField("relative_alt", T.IntegerType()),
    T.StructField("hdg", T.IntegerType()),
    T.StructField("vx", T.IntegerType()),
    T.StructField("vy", T.IntegerType()),
])

CAPTURE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

SCHEMAS = {
    "packets": PACKETS,
    "devices": DEVICES,
    "telemetry": TELEMETRY,
    "capture_files": CAPTURE_FILES,
}

# Survey output columns, in order.
TRACK_COLUMNS = ["capture_id", "ts_sec", "Date", "Time", "Latitude", "Longitude", "Altitude", "Heading"]
SURVEY_COLUMNS = TRACK_COLUMNS + ["label", "signal"]
