"""Schemas of the feed's tables, fixed in code and never inferred."""

from pyspark.sql import types as T

# The message log as stored: one row per delivery.
MESSAGE_LOG = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("value", T.BinaryType()),
])

# The log with the time at which each row was committed to it.
COMMITTED_LOG = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# What a consumer needs from a delivery: the id, the payload bytes and the arrival time.
ENVELOPE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# The typed station record, in wire order.
STATION_FIELDS = ["id", "name", "address", "lon", "lat", "elevation"]
STATION = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("address", T.StringType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("elevation", T.IntegerType(), False),
])

# Seed CSV records as read by a header-less text reader.
SEED_ROWS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STATION_FIELDS]
)

# Warehouse metric tables, as appended by the feed.
MINMAX_LEVELS = T.StructType([
    T.StructField("min_elevation", T.IntegerType()),
    T.StructField("max_elevation", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])
AVERAGE_LEVELS = T.StructType([
    T.StructField("avg_elevation", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])
MEDIAN_LEVELS = T.StructType([
    T.StructField("median", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

# Column order of a window's metric row.
WINDOW_METRIC_COLUMNS = [
    "window_start", "window_end", "row_count", "min_elevation", "max_elevation",
    "avg_elevation", "median", "true_median",
]
