"""Streaming jobs over the login feed (landed log records arriving in ``received_at`` order).

Each job is a function returning the streaming DataFrame, plus a ``run_*`` function of
``(spark, tables_dir)`` that runs it over the feed and returns the result as a batch
DataFrame.  These take, where they apply:

``work``
    The job's own folder for its checkpoint and output, by default a new one under the shared
    folder.  A run with the folder of an earlier one goes on where that stopped.
``trigger``
    How to run: by default through all data there is, then stop;
    ``{"processingTime": "1 minute"}`` follows the feed until cancelled.
``finished``
    Whether the feed is complete, so that its last windows can be closed.  A job that will be
    resumed passes False until its last run.
``lateness``
    How far behind the latest arrival a row may come and still be counted.  By default there is
    no limit, and windows are closed at the end of the feed, so that none of its rows is left
    out whatever their order.  ``"0 seconds"`` closes each window when a later one begins, which
    suits a feed that comes in order and bounds the state of one that never ends.  Rows that
    come later than allowed make the job fail, then and on every later run.
``max_files``
    Files read per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog import schemas
from widelog.functions.text import format_row
from widelog.functions.times import parse_event_time, utc_wall_time
from widelog.operators.decode import select_fields
from widelog.operators.feed import feed_to_wide_rows
from widelog.operators.report import REPORT_KEYS, approx_users
from widelog.plans.sql import query
from widelog.session import fresh_dir
from widelog.sinks.text import print_batches, run_folder, write_text_stream
from widelog.sources.stored import insert_log_rows, read_stored, stored_form
from widelog.sources.tables import MAX_FILES_PER_TRIGGER, stream_login_feed
from widelog.sources.updates import Updates
from widelog.streaming.runs import UNTIL_END, drain, end_input, feed_with_end_marker, open_control, started

RECORD = schemas.LOG_FIELDS

# -- select * over a stream ----------------------------------------------------------------

def sql_append(feed: DataFrame, sql: str = "SELECT * FROM log", name: str = "log") -> DataFrame:
    """Name the stream's six log fields as table ``name`` and run ``sql`` over it.

    The result is written in append mode only; Spark refuses to start a query whose result
    would update earlier output (an aggregation without a watermark, for example).
    """
    return query(select_fields(feed, RECORD), sql, name)


def run_stream_sql_append(spark: SparkSession, tables_dir: str, sql: str = "SELECT * FROM log",
                          work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the feed through :func:`sql_append` into Parquet; return what was appended."""
    work = work or fresh_dir(spark, "stream_sql_append")
    result = sql_append(stream_login_feed(spark, tables_dir), sql)
    drain(result.writeStream.format("parquet").outputMode("append"), f"{work}/checkpoint",
          f"{work}/out", trigger)
    return spark.read.schema(result.schema).parquet(f"{work}/out")


def run_stream_sink_text(spark: SparkSession, tables_dir: str, work: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Stream the feed's log records as text lines into a run-stamped folder; return the lines."""
    work = work or fresh_dir(spark, "stream_sink_text")
    run_time = started(spark, work)
    records = select_fields(stream_login_feed(spark, tables_dir), RECORD)
    query = write_text_stream(records, f"{work}/text", f"{work}/checkpoint", run_time,
                              trigger=trigger or {"availableNow": True})
    query.awaitTermination()
    # Reading the run folder itself goes through the sink's commit log: only committed
    # files are seen.
    return spark.read.text(run_folder(f"{work}/text", run_time)).select(F.col("value").alias("line"))


def run_stream_console_print(spark: SparkSession, tables_dir: str, work: str | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Print each of the feed's log records as a text line as it arrives; return the lines."""
    work = work or fresh_dir(spark, "stream_console_print")
    lines = stream_login_feed(spark, tables_dir).select(format_row(*RECORD).alias("line"))
    drain(lines.writeStream.foreachBatch(print_batches(f"{work}/lines")), f"{work}/checkpoint", trigger=trigger)
    return (spark.read.schema("line STRING").option("recursiveFileLookup", "true")
            .parquet(f"{work}/lines"))


# -- de-duplication ------------------------------------------------------------------------

def dedupe_stream(feed: DataFrame, within: str = "1 hour") -> DataFrame:
    """Drop redelivered records, keeping the first arrival of each.

    Copies of a record that arrive within ``within`` of the previous copy fall into one
    session window; each session is emitted once, when the watermark (``within`` behind the
    latest arrival) passes its end, with the earliest ``received_at`` of its copies.  That is
    the first arrival whatever order the copies are processed in, and the state for a record
    is dropped once its session closes.  Emitted rows are never retracted.
    """
    sessions = (feed.withWatermark("received_at", within)
                .groupBy(*RECORD, F.session_window("received_at", within).alias("s"))
                .agg(F.min("received_at").alias("received_at")))
    return sessions.select(*RECORD, "received_at")


def run_stream_dedupe_login_feed(spark: SparkSession, tables_dir: str, within: str = "1 hour", **run) -> DataFrame:
    """The feed's records, each at its first arrival, by :func:`dedupe_stream`."""
    return _run_windowed(spark, tables_dir, "stream_dedupe_login_feed",
                         lambda feed: dedupe_stream(feed, within), schemas.LOGIN_FEED, **run)


# -- hourly distinct users -----------------------------------------------------------------

def hourly_users(feed: DataFrame, lateness: str = "0 seconds") -> DataFrame:
    """Events and exact distinct users per app and hour of arrival, each hour emitted once.

    Two chained aggregations, both JVM-side: first per (hour, app, user), which also counts
    that user's events, then per (hour, app).  The first step's state holds one row per user
    active in an open hour, never a list of users.  An hour is final when the watermark (the
    latest arrival less ``lateness``) passes its end: with the default, once a later hour
    starts.  Rows arriving after their hour is final are dropped, so a feed that is not in
    arrival order needs a ``lateness`` covering its disorder.
    """
    marked = feed.withWatermark("received_at", lateness)
    per_user = (marked.groupBy(F.window("received_at", "1 hour").alias("w"), "appKey", "userId")
                .agg(F.count(F.lit(1)).alias("n")))
    per_app = (per_user.groupBy(F.window(F.window_time("w"), "1 hour").alias("w"), "appKey")
               .agg(F.sum("n").alias("events"), F.count("userId").alias("uv")))
    return per_app.select(F.col("w.start").alias("hour"), "appKey", "events", "uv")


def approx_hourly_users(feed: DataFrame, lg_k: int = 14, lateness: str = "0 seconds") -> DataFrame:
    """Events and estimated distinct users per app and hour, one bounded sketch per group.

    Hours are final as in :func:`hourly_users`; estimates as in
    :func:`widelog.operators.report.approx_users`.
    """
    marked = feed.withWatermark("received_at", lateness)
    return (marked.groupBy(F.window("received_at", "1 hour").alias("w"), "appKey")
            .agg(F.count(F.lit(1)).alias("events"),
                 approx_users("userId", lg_k).alias("uv_estimate"))
            .select(F.col("w.start").alias("hour"), "appKey", "events", "uv_estimate"))


def _until_end(spark: SparkSession, tables_dir: str, build, write, work: str, finished: bool = True,
               trigger: dict | None = None, max_files: int = MAX_FILES_PER_TRIGGER) -> None:
    """Run ``build`` over the feed and hand it to ``write``; close all windows if the feed is finished.

    The end marker is written after all data is read, and read by a second run from the same
    checkpoint: in any earlier batch it would make the rows of later batches late.
    """
    control = f"{work}/control"
    open_control(spark, control)

    def once() -> None:
        feed = stream_login_feed(spark, tables_dir, max_files=max_files)
        writer, path = write(build(feed_with_end_marker(spark, feed, control)).writeStream)
        drain(writer, f"{work}/checkpoint", path, trigger)

    once()
    if finished:
        end_input(spark, control)
        once()


def _run_windowed(spark: SparkSession, tables_dir: str, name: str, build, out_schema,
                  work: str | None = None, **run) -> DataFrame:
    work = work or fresh_dir(spark, name)
    _until_end(spark, tables_dir, build,
               lambda w: (w.format("parquet").outputMode("append"), f"{work}/out"), work, **run)
    return spark.read.schema(out_schema).parquet(f"{work}/out")


HOURLY_SCHEMA = "hour TIMESTAMP, appKey STRING, events BIGINT, uv BIGINT"
APPROX_HOURLY_SCHEMA = "hour TIMESTAMP, appKey STRING, events BIGINT, uv_estimate DOUBLE"


def run_stream_uv_hourly(spark: SparkSession, tables_dir: str, lateness: str = UNTIL_END, **run) -> DataFrame:
    """Events and distinct users of every hour, by :func:`hourly_users`."""
    return _run_windowed(spark, tables_dir, "stream_uv_hourly",
                         lambda feed: hourly_users(feed, lateness), HOURLY_SCHEMA, **run)


def run_stream_approx_uv_hourly(spark: SparkSession, tables_dir: str, lateness: str = UNTIL_END, **run) -> DataFrame:
    """Events and estimated users of every hour, by :func:`approx_hourly_users`."""
    return _run_windowed(spark, tables_dir, "stream_approx_uv_hourly",
                         lambda feed: approx_hourly_users(feed, lateness=lateness), APPROX_HOURLY_SCHEMA, **run)


# -- late arrivals -------------------------------------------------------------------------

def mark_late(feed: DataFrame, threshold: str = "1 hour") -> DataFrame:
    """Flag records arriving more than ``threshold`` after their (readable) event time."""
    event_time = parse_event_time("time")
    arrival = utc_wall_time("received_at")
    late = F.coalesce(arrival > event_time + F.expr(f"INTERVAL {threshold}"), F.lit(False))
    return feed.select("appKey", "userId", "time", "received_at",
                       event_time.alias("event_time"), late.alias("late"))


LATE_SCHEMA = ("appKey STRING, userId STRING, time STRING, received_at TIMESTAMP, "
               "event_time TIMESTAMP_NTZ, late BOOLEAN")


def run_stream_late_split(spark: SparkSession, tables_dir: str, work: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Route late records to ``late=true`` and the rest to ``late=false``; return both."""
    work = work or fresh_dir(spark, "stream_late_split")
    result = mark_late(stream_login_feed(spark, tables_dir))
    drain(result.writeStream.format("parquet").outputMode("append").partitionBy("late"),
          f"{work}/checkpoint", f"{work}/out", trigger)
    return spark.read.schema(LATE_SCHEMA).parquet(f"{work}/out")


# -- ingest into the stored table ----------------------------------------------------------

def ingest_stream(feed: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Landed records as stored wide rows; exact repeats (all seven columns) written once.

    For sinks that can only append.  :func:`run_stream_ingest_login_feed` looks up keys instead.

    Exact repeats share their arrival time, so grouping by all seven columns with a watermark
    on ``received_at`` finds them with bounded state.  Being an aggregation, it collapses
    repeats map-side before the shuffle, however many copies one record has.  A row is
    written once the watermark (``lateness`` behind the latest arrival) passes its arrival.
    """
    distinct = (feed.withWatermark("received_at", lateness)
                .groupBy(*RECORD, "received_at").count()
                .select(*RECORD, "received_at"))
    return stored_form(feed_to_wide_rows(distinct, deduplicate=False))


def run_stream_ingest_login_feed(spark: SparkSession, tables_dir: str, path: str | None = None,
                                 work: str | None = None, trigger: dict | None = None,
                                 max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Add the feed's wide rows to a stored table at ``path`` (new if not given); return the table.

    Rows go in by their keys, which are made from the whole record.  So repeats add nothing, in
    whatever batch and order they come, and other jobs may write to the table in between.
    """
    work = work or fresh_dir(spark, "stream_ingest_login_feed")
    target = path or f"{work}/stored"

    def insert(batch: DataFrame, batch_id: int) -> None:
        insert_log_rows(feed_to_wide_rows(batch), target)

    feed = stream_login_feed(spark, tables_dir, max_files=max_files)
    drain(feed.writeStream.foreachBatch(insert), f"{work}/checkpoint", trigger=trigger)
    return read_stored(spark, target).select("rowkey", "cells")


# -- the running report --------------------------------------------------------------------

#: Parts into which the rows of one (group, user) pair are spread.
PARTS = 16


def running_report(feed: DataFrame) -> DataFrame:
    """Exact distinct users per app, channel and scene over everything seen so far.

    Each (group, user) pair is kept once in the de-duplication state, so repeated and
    re-sent rows never raise a count; the aggregation then counts the pairs per group.
    Run in update mode: after each micro-batch only the changed groups are emitted.
    """
    keys = ["appKey", "ccode", "scene"]
    # A first pass per part of a pair's rows keeps a busy pair out of a single task.
    part = F.pmod(F.xxhash64("time", "received_at"), F.lit(PARTS))
    parts = feed.withColumn("part", part).dropDuplicates([*keys, "userId", "part"])
    pairs = parts.dropDuplicates([*keys, "userId"])
    return pairs.groupBy(*keys).agg(F.count("userId").alias("uv"))


REPORT_SCHEMA = "appKey STRING, ccode STRING, scene STRING, uv BIGINT, batch BIGINT"


def run_stream_uv_report(spark: SparkSession, tables_dir: str, work: str | None = None,
                         trigger: dict | None = None, merge_every: int = 50,
                         max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Run the feed through :func:`running_report`, keeping every batch's updates; return the report.

    Every ``merge_every`` batches the report is written out whole, so that a reader never has
    more than so many batches of updates to go through; see :func:`followed_report`.
    """
    work = work or fresh_dir(spark, "stream_uv_report")
    updates = Updates(spark, f"{work}/updates", REPORT_SCHEMA)
    if updates.merged() is None:
        updates.note_merged(-1)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        updates.add(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        if batch_id - updates.merged() >= merge_every:
            rows = _report_rows(spark, work).groupBy(*REPORT_KEYS).agg(F.max(F.struct("batch", "uv")).alias("last"))
            rows.select(*REPORT_KEYS, "last.uv", "last.batch").write.mode("overwrite").parquet(f"{work}/report/upto={batch_id}")
            updates.note_merged(batch_id)

    result = running_report(stream_login_feed(spark, tables_dir, max_files=max_files))
    drain(result.writeStream.outputMode("update").foreachBatch(write_updates),
          f"{work}/checkpoint", trigger=trigger)
    return followed_report(spark, work)


def _report_rows(spark: SparkSession, work: str) -> DataFrame:
    """The last whole report and all updates since, with the batch of each row."""
    updates = Updates(spark, f"{work}/updates", REPORT_SCHEMA)
    upto, rows = updates.merged(), updates.waiting()
    whole = spark.read.schema(REPORT_SCHEMA).parquet(f"{work}/report/upto={upto}") if upto >= 0 else spark.createDataFrame([], REPORT_SCHEMA)
    return whole if rows is None else whole.unionByName(rows)


def followed_report(spark: SparkSession, work: str) -> DataFrame:
    """The current report of the job of ``work``, also while it is running."""
    return latest_groups(_report_rows(spark, work))


def current_report(spark: SparkSession, updates: str) -> DataFrame:
    """The latest row of every group from a folder of per-batch report updates."""
    return latest_groups(spark.read.schema(REPORT_SCHEMA).option("recursiveFileLookup", "true").parquet(updates))


def latest_groups(rows: DataFrame) -> DataFrame:
    """The count of every group in its latest batch."""
    return rows.groupBy(*REPORT_KEYS).agg(F.max_by("uv", "batch").cast("long").alias("uv"))
