"""Active users of the last days, estimated from one small summary for each app and day.

A summary is a sketch of the day's users.  Sketches of several days merge into one that does not
count a user twice, so any span of days can be read from its summaries without the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog.functions import keys as K
from widelog.operators.decode import decode_log
from widelog.operators.scan import is_stored

SUMMARY = "appKey STRING, users BINARY, day DATE"


def daily_users(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """A sketch of the users of each app and day of write time, over keys with a real date.

    The sketch skips empty strings, so every id is prefixed; NULL users are not counted.
    """
    dated = rows.where(K.valid_key("rowkey")).withColumn("day", K.key_day_date("rowkey")).where(F.col("day").isNotNull())
    return (decode_log(dated, keep=["day"]).groupBy("appKey", "day")
            .agg(F.hll_sketch_agg(F.concat(F.lit("u"), "userId"), lg_k).alias("users")))


def read_daily_users(spark: SparkSession, path: str) -> DataFrame:
    """All summaries kept at ``path``."""
    return spark.read.schema(SUMMARY).parquet(path)


def add_daily_users(rows: DataFrame, path: str) -> None:
    """Add the summaries of days that ``path`` does not have; those it has stay as they are.

    Of a stored log table only the new days are read.
    """
    try:
        known = [r.day for r in read_daily_users(rows.sparkSession, path).select("day").distinct().collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = []
    if known and is_stored(rows):
        rows = rows.where(~F.col("key_day").isin([f"{day:%y%m%d}" for day in known]))
    daily_users(rows).where(~F.col("day").isin(known) if known else F.lit(True)).write.mode("append").partitionBy("day").parquet(path)


def active_users(summaries: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Per app and calendar day, the estimated users of the last ``spans`` days, that day included.

    There is a row for every day up to the last one summarised on which the app has a summary
    within the longest span.
    """
    # Each summary counts on its own day and on those after it.
    later = summaries.select("appKey", "users", F.posexplode(F.sequence("day", F.date_add("day", max(spans) - 1))).alias("age", "day"))
    within = later.where(F.col("day") <= summaries.agg(F.max("day")).scalar())
    estimate = lambda span: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < span, F.col("users")))), F.lit(0))
    return within.groupBy("appKey", "day").agg(*(estimate(span).cast("double").alias(f"users_{span}") for span in spans))
