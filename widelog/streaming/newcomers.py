"""Users of the arriving feed whom the log table does not know yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog.operators.decode import decode_log
from widelog.session import fresh_dir
from widelog.sources.tables import MAX_FILES_PER_TRIGGER, read_log_rows, stream_login_feed, table_path
from widelog.streaming.runs import drain

USERS = "appKey STRING, userId STRING"
NEW_USERS = f"{USERS}, ccode STRING, received_at TIMESTAMP"


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Each user's earliest record: ``appKey, userId, ccode, received_at``."""
    first = F.min(F.struct("received_at", "ccode"))
    return (feed.where(F.col("userId").isNotNull()).groupBy("appKey", "userId").agg(first.alias("first"))
            .select("appKey", "userId", "first.ccode", "first.received_at"))


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows whose user is not among ``users``; a NULL app equals a NULL app."""
    there = users.select(F.col("appKey").alias("app"), F.col("userId").alias("user"))
    return rows.join(there, F.col("appKey").eqNullSafe(F.col("app")) & (F.col("userId") == F.col("user")), "left_anti")


def run_stream_new_users(spark: SparkSession, tables_dir: str, work: str | None = None, trigger: dict | None = None,
                         max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Report each user of the feed once who is in no row of ``log_rows``, with the channel that brought them.

    A user is one within an app.  Each batch's new users go to a folder of its own, which a
    batch that runs again replaces; it compares only with the batches before it, so a restart
    neither repeats nor loses a user.  ``work`` and ``trigger`` as in :mod:`widelog.streaming.feed`.
    """
    work = work or fresh_dir(spark, "stream_new_users")
    known, found = f"{work}/known", f"{work}/new_users"
    reported = lambda: spark.read.schema(f"{NEW_USERS}, batch_id BIGINT").parquet(found)
    try:
        reported()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The log's users are gathered once; the empty batch says that they are complete.
        log = decode_log(read_log_rows(spark, table_path(tables_dir, "log_rows")))
        log.where(F.col("userId").isNotNull()).select("appKey", "userId").distinct().write.mode("overwrite").parquet(known)
        spark.createDataFrame([], NEW_USERS).coalesce(1).write.mode("overwrite").parquet(f"{found}/batch_id=-1")

    def report(batch: DataFrame, batch_id: int) -> None:
        new = without_users(first_arrivals(batch), spark.read.schema(USERS).parquet(known))
        new = without_users(new, reported().where(F.col("batch_id") < batch_id))
        new.write.mode("overwrite").parquet(f"{found}/batch_id={batch_id}")

    feed = stream_login_feed(spark, tables_dir, max_files=max_files)
    drain(feed.writeStream.foreachBatch(report), f"{work}/checkpoint", trigger=trigger)
    return reported().drop("batch_id")
