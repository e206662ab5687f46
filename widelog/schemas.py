"""Explicit schemas of the tables the jobs read.  Nothing is inferred from data."""

from pyspark.sql import types as T

#: Log fields in the log table's column order.
LOG_FIELDS = ["appKey", "ccode", "scene", "type", "userId", "time"]

#: Where each log field lives in a wide row (family ``ext``).
LOG_CELLS = {
    "appKey": "ext:appKey",
    "ccode": "ext:channelCode",
    "scene": "ext:scene",
    "type": "ext:type",
    "userId": "ext:userId",
    "time": "ext:time",
}

#: Wide rows as a scan of the store returns them.
LOG_ROWS = T.StructType([
    T.StructField("rowkey", T.BinaryType(), False),
    T.StructField("cells", T.MapType(T.StringType(), T.BinaryType(), True), True),
])

#: Versioned cell writes.
LOG_CELLS_SCHEMA = T.StructType([
    T.StructField("rowkey", T.BinaryType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("qualifier", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("value", T.BinaryType(), True),
])

#: Log records as a landing feed delivers them.
LOGIN_FEED = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in LOG_FIELDS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

#: Key ranges to report on.
SCAN_WINDOWS = T.StructType([
    T.StructField("window_id", T.LongType(), False),
    T.StructField("start_row", T.StringType(), False),
    T.StructField("stop_row", T.StringType(), False),
    T.StructField("label", T.StringType(), True),
])

#: A decoded log record: six nullable strings.
LOG_RECORD = T.StructType([T.StructField(name, T.StringType(), True) for name in LOG_FIELDS])
