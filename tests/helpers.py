from pyspark.sql import SparkSession

from widelog import schemas


def wide_rows(spark: SparkSession, rows):
    """Wide rows from (key text or bytes, {cell: text or bytes or None})."""
    data = []
    for key, cells in rows:
        raw = key.encode() if isinstance(key, str) else key
        entries = {k: (v.encode() if isinstance(v, str) else v) for k, v in cells.items() if v is not None}
        data.append((bytearray(raw), {k: bytearray(v) for k, v in entries.items()}))
    return spark.createDataFrame(data, schemas.LOG_ROWS)


def log_row(key, app, channel, scene, user, type_="login_in", time="2018-11-11T00:00"):
    return key, {"ext:appKey": app, "ext:channelCode": channel, "ext:scene": scene,
                 "ext:userId": user, "ext:type": type_, "ext:time": time}
