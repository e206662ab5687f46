"""Batch jobs, each a function of ``(spark, tables_dir, **parameters)`` returning a DataFrame.

``tables_dir`` holds the tables as ``<name>.parquet``: ``log_rows`` (wide rows as a scan
returns them), ``log_cells`` (later versioned cell writes), ``login_feed`` (landed log
records) and ``scan_windows`` (key ranges to report on).  Jobs that write (text reports,
the stored table) put their output in a new folder under the session's shared checkpoint
folder unless given a path, and return what they wrote.

Default parameters pick a range inside the data: the week of keys from ``250310000000`` to
``250317000000`` (10 to 17 March 2025).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog import schemas
from widelog.functions import keys as K
from widelog.operators import concurrency, decode, feed, journeys, quality, report, scan, trailing
from widelog.plans.sql import REPORT_SQL, query
from widelog.session import fresh_dir, shared_dir
from widelog.sinks.text import write_text
from widelog.sources import stored
from widelog.sources.tables import (
    read_log_cells,
    read_log_rows,
    read_login_feed,
    read_scan_windows,
    table_path,
)

DEFAULT_START = "250310000000"
DEFAULT_STOP = "250317000000"
DEFAULT_FROM = datetime(2025, 3, 10)
DEFAULT_TO = datetime(2025, 3, 17)


def _rows(spark: SparkSession, tables_dir: str, stored_path: str | None = None) -> DataFrame:
    """The log table: the stored layout at ``stored_path`` if given, else ``log_rows`` as scanned.

    Range jobs read the stored layout through partition and row-group pruning; the raw
    table is filtered row by row.
    """
    if stored_path:
        return stored.read_stored_log(spark, stored_path)
    return read_log_rows(spark, table_path(tables_dir, "log_rows"))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_login_feed(spark, table_path(tables_dir, "login_feed"))


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_cells(spark, table_path(tables_dir, "log_cells"))


# -- the flagship report -------------------------------------------------------------------

def batch_uv_report(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                    stop: str = DEFAULT_STOP, base: str | None = None,
                    run_time: datetime | None = None, stored_path: str | None = None) -> DataFrame:
    """Distinct users per app, channel and scene over one salted key range, written as text.

    Bounds are checked before anything is read.  With ``stored_path`` the rows come from
    the stored layout (see :func:`build_log_table`), which reads only the range's days and
    row groups.  The report is checkpointed once (it is
    small next to its input) and both written to ``<base>/<run stamp>`` and returned, so the
    scan runs once.  An existing run folder makes the job fail rather than overwrite it.
    """
    scan.check_bounds(start, stop)
    result = report.uv_report(_rows(spark, tables_dir, stored_path), start, stop)
    shared_dir(spark)
    result = result.checkpoint()
    write_text(result, base or fresh_dir(spark, "batch_uv_report"), run_time)
    return result


def sink_text(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
              stop: str = DEFAULT_STOP, base: str | None = None,
              run_time: datetime | None = None, stored_path: str | None = None) -> DataFrame:
    """Write the report as text lines in a new run folder and return the lines read back."""
    scan.check_bounds(start, stop)
    result = report.uv_report(_rows(spark, tables_dir, stored_path), start, stop)
    folder = write_text(result, base or fresh_dir(spark, "sink_text"), run_time)
    return spark.read.text(folder).select(F.col("value").alias("line"))


def sql_over_log(spark: SparkSession, tables_dir: str, sql: str = REPORT_SQL) -> DataFrame:
    """Name the decoded log table ``log`` and run ``sql`` over it (default: the report)."""
    return query(decode.decode_log(_rows(spark, tables_dir)), sql, "log")


# -- scans ---------------------------------------------------------------------------------

def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (row key, cell) of the log table as text."""
    return scan.explode_cells(_rows(spark, tables_dir))


def scan_latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every cell of the later cell writes."""
    return scan.latest_cells_text(_cells(spark, tables_dir))


def scan_rowkey_range(spark: SparkSession, tables_dir: str, start: str = "0a|250310",
                      stop: str = "0a|250311", stored_path: str | None = None) -> DataFrame:
    """Keys in one byte range of the whole key, salt included."""
    table = stored.read_stored(spark, stored_path) if stored_path else _rows(spark, tables_dir)
    rows = scan.rowkey_range(table, start, stop)
    return rows.select(F.make_valid_utf8(F.col("rowkey").cast("string")).alias("rowkey"))


def scan_salted_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                      stop: str = DEFAULT_STOP, stored_path: str | None = None) -> DataFrame:
    """One logical key range under all 256 salts: ``rowkey, salt, rest``."""
    return scan.salted_range_keys(_rows(spark, tables_dir, stored_path), start, stop)


def salted_rowkey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every valid key from its salt bucket and rest: ``rowkey, bucket, rebuilt``.

    ``bucket`` is the salt read as a hex number; ``rebuilt`` is the key built back from the
    bucket and the rest, which must equal ``rowkey``.
    """
    rows = _rows(spark, tables_dir).where(K.valid_key("rowkey"))
    bucket = F.conv(K.key_salt("rowkey"), 16, 10).cast("int")
    rest = F.make_valid_utf8(K.key_rest("rowkey").cast("string"))
    return rows.select(F.make_valid_utf8(F.col("rowkey").cast("string")).alias("rowkey"),
                       bucket.alias("bucket"),
                       F.make_valid_utf8(K.salted_rowkey(bucket, rest).cast("string")).alias("rebuilt"))


def salted_split_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salted start and stop keys of every window, one pair per bucket."""
    return scan.salted_split_bounds(read_scan_windows(spark, table_path(tables_dir, "scan_windows")))


def salt_bucket_counts(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                       stop: str = DEFAULT_STOP, stored_path: str | None = None) -> DataFrame:
    """Rows per salt in one range, all 256 salts."""
    return scan.salt_bucket_counts(_rows(spark, tables_dir, stored_path), start, stop)


# -- decoding ------------------------------------------------------------------------------

def project_cell(spark: SparkSession, tables_dir: str, family: str = "ext",
                 qualifier: str = "userId") -> DataFrame:
    """One named cell of every row as text."""
    return decode.project_cell(_rows(spark, tables_dir), family, qualifier)


def project_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wide row as one log record, key first."""
    return decode.decode_log(_rows(spark, tables_dir), keep_rowkey=True)


def project_fields(spark: SparkSession, tables_dir: str,
                   fields: Sequence[str] = schemas.LOG_FIELDS) -> DataFrame:
    """Landed log records with exactly the listed fields, in order."""
    return decode.select_fields(_feed(spark, tables_dir), fields)


def normalize_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time parsed from ``ext:time`` and write time from the key, per row."""
    return quality.normalize_event_time(_rows(spark, tables_dir))


# -- text rendering ------------------------------------------------------------------------

def format_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival times rendered as the stream generator prints times."""
    return feed.feed_event_time_text(_feed(spark, tables_dir))


def format_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records as sink text lines."""
    return feed.feed_lines(_feed(spark, tables_dir))


def format_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records in the log class's text form."""
    return feed.feed_log_text(_feed(spark, tables_dir))


# -- reports -------------------------------------------------------------------------------

def agg_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per app, channel and scene over every row of the log table."""
    return report.distinct_users(decode.decode_log(_rows(spark, tables_dir)))


def uv_report_hourly(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                     stop: str = DEFAULT_STOP, stored_path: str | None = None) -> DataFrame:
    """The report per hour of write time."""
    return report.uv_report_hourly(_rows(spark, tables_dir, stored_path), start, stop)


def uv_report_by_type(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                      stop: str = DEFAULT_STOP, stored_path: str | None = None) -> DataFrame:
    """The report per event type."""
    return report.uv_report_by_type(_rows(spark, tables_dir, stored_path), start, stop)


def uv_report_rollup(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                     stop: str = DEFAULT_STOP, stored_path: str | None = None) -> DataFrame:
    """The report at every level of app > channel > scene."""
    return report.uv_report_rollup(_rows(spark, tables_dir, stored_path), start, stop)


def top_scenes_per_app(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                       stop: str = DEFAULT_STOP, k: int = 3, stored_path: str | None = None) -> DataFrame:
    """Per app, the k scenes with the most distinct users."""
    return report.top_scenes_per_app(_rows(spark, tables_dir, stored_path), start, stop, k)


def uv_daily_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events and distinct users per app."""
    return report.uv_daily_by_app(_rows(spark, tables_dir))


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and day, active users and first-time users."""
    return report.new_users_per_day(_rows(spark, tables_dir))


def approx_distinct_users(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                          stop: str = DEFAULT_STOP, stored_path: str | None = None) -> DataFrame:
    """The report with estimated distinct counts."""
    return report.approx_distinct_users(_rows(spark, tables_dir, stored_path), start, stop)


def active_users_trailing(spark: SparkSession, tables_dir: str, path: str | None = None,
                          stored_path: str | None = None) -> DataFrame:
    """Per app and day, the estimated users of the last 7 and 30 days, from daily summaries alone.

    Days that the summaries at ``path`` (new if not given) do not have yet are added first.
    """
    path = path or fresh_dir(spark, "daily_users")
    trailing.add_daily_users(_rows(spark, tables_dir, stored_path), path)
    return trailing.active_users(trailing.read_daily_users(spark, path))


def uv_report_event_time(spark: SparkSession, tables_dir: str, start: datetime = DEFAULT_FROM,
                         stop: datetime = DEFAULT_TO) -> DataFrame:
    """The report over an event-time interval."""
    return report.uv_report_event_time(_rows(spark, tables_dir), start, stop)


def uv_report_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report once per scan window."""
    windows = read_scan_windows(spark, table_path(tables_dir, "scan_windows"))
    return report.uv_report_per_window(_rows(spark, tables_dir), windows)


def uv_report_current(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                      stop: str = DEFAULT_STOP) -> DataFrame:
    """The report over the table with the later cell writes applied."""
    return report.uv_report_current(_rows(spark, tables_dir), _cells(spark, tables_dir), start, stop)


# -- quality -------------------------------------------------------------------------------

def rowkey_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with malformed keys and the reason."""
    return quality.rowkey_quarantine(_rows(spark, tables_dir))


def log_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of decoded records, one row per (key, problem)."""
    return quality.log_record_validation(_rows(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str,
                 threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Records written long after their event time."""
    return quality.late_records(_rows(spark, tables_dir), threshold)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each app and first day were active again so many days later."""
    return report.user_retention(_rows(spark, tables_dir))


def channel_attribution(spark: SparkSession, tables_dir: str, goal: str = "pay") -> DataFrame:
    """Users per app by the channel that first brought them, and how many reached ``goal``."""
    return report.channel_attribution(_rows(spark, tables_dir), goal)


def channel_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and pair of channels, how many users came through both."""
    return journeys.channel_overlap(_rows(spark, tables_dir))


def event_funnel(spark: SparkSession, tables_dir: str, steps: Sequence[str] = ("register", "login_in", "pay")) -> DataFrame:
    """Per app, how many users got through a series of event types in order."""
    return journeys.event_funnel(_rows(spark, tables_dir), steps)


def peak_active_users(spark: SparkSession, tables_dir: str, timeout: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Per app and day, the most users active at the same time, and when."""
    return concurrency.peak_active_users(_rows(spark, tables_dir), timeout)


def cell_qualifier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell name: occurrences, empty, invalid UTF-8, longest value."""
    return quality.cell_qualifier_profile(_rows(spark, tables_dir))


# -- the landing feed ----------------------------------------------------------------------

def dedupe_login_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records with redeliveries collapsed to the first arrival."""
    return feed.dedupe_feed(_feed(spark, tables_dir))


def ingest_login_feed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Turn landed records into salted wide rows and add those not yet there to the stored table.

    With no ``path`` a new stored table is made under the shared folder.  Returns all of the
    feed's rows, also those that were there before.
    """
    target = path or fresh_dir(spark, "stored_log")
    rows = feed.feed_to_wide_rows(_feed(spark, tables_dir))
    stored.insert_log_rows(rows, target)
    if path is None:
        return stored.read_stored(spark, target).select("rowkey", "cells")
    return rows


# -- the stored table ----------------------------------------------------------------------

def build_log_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the log table into the stored layout; return its valid-key rows."""
    target = path or fresh_dir(spark, "stored_log")
    stored.build_log_table(_rows(spark, tables_dir), target)
    return stored.read_stored_log(spark, target).select("rowkey", "cells", K.key_day("rowkey").alias("key_day"))


def uv_report_stored_range(spark: SparkSession, tables_dir: str, start: str = "250312180000",
                           stop: str = "250313060000", stored_path: str | None = None) -> DataFrame:
    """The distinct-user report of one key range, read from the stored table's days in it.

    With no ``stored_path`` the stored table is first built from ``log_rows`` in a new folder.
    """
    if stored_path is None:
        stored_path = fresh_dir(spark, "stored_log")
        stored.build_log_table(_rows(spark, tables_dir), stored_path)
    return report.uv_report(stored.read_stored_log(spark, stored_path), start, stop)


def apply_cell_puts(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the later cell writes into the stored table in place; return the whole table.

    With no ``path`` the stored table is first built from ``log_rows`` in a new folder.
    """
    target = path
    if target is None:
        target = fresh_dir(spark, "stored_log")
        stored.build_log_table(_rows(spark, tables_dir), target)
    stored.merge_cell_puts(spark, _cells(spark, tables_dir), target)
    return stored.read_stored(spark, target).select("rowkey", "cells")


def erase_users(spark: SparkSession, tables_dir: str, users_path: str | None = None, path: str | None = None) -> DataFrame:
    """Erase all records of the users listed at ``users_path`` from the stored table; return what is left.

    The list is a Parquet table with a column ``userId``; without one, everybody who registered
    in the login feed is erased.  With no ``path`` the stored table is first built from
    ``log_rows`` in a new folder.
    """
    target = path
    if target is None:
        target = fresh_dir(spark, "stored_log")
        stored.build_log_table(_rows(spark, tables_dir), target)
    users = spark.read.parquet(users_path) if users_path else _feed(spark, tables_dir).where("type = 'register'")
    stored.erase_users(users, target)
    return stored.read_stored(spark, target).select("rowkey", "cells")


def uv_report_restatement(spark: SparkSession, tables_dir: str, start: str | None = None, stop: str | None = None,
                          path: str | None = None, base: str | None = None,
                          run_time: datetime | None = None) -> DataFrame:
    """Merge the later cell writes into the stored table, publish the report anew, list what changed.

    One row per group whose count differs; a report without the group gives NULL.  Without
    bounds every valid key counts.  The new report is written to ``<base>/<run stamp>``.  With
    no ``path`` the stored table is first built from ``log_rows`` in a new folder.
    """
    if (start, stop) != (None, None):
        scan.check_bounds(start, stop)
    shared_dir(spark)
    target = path
    if target is None:
        target = fresh_dir(spark, "stored_log")
        stored.build_log_table(_rows(spark, tables_dir), target)

    def current() -> DataFrame:
        rows = stored.read_stored_log(spark, target)
        if (start, stop) == (None, None):
            return report.distinct_users(decode.decode_log(rows)).checkpoint()
        return report.uv_report(rows, start, stop).checkpoint()

    before = current()
    stored.merge_cell_puts(spark, _cells(spark, tables_dir), target)
    after = current()
    write_text(after, base or fresh_dir(spark, "uv_report_restatement"), run_time)
    both = before.withColumnRenamed("uv", "uv_before").unionByName(
        after.withColumnRenamed("uv", "uv_after"), allowMissingColumns=True)
    counts = both.groupBy(*report.REPORT_KEYS).agg(*(F.max(c).alias(c) for c in ("uv_before", "uv_after")))
    return counts.where(~F.col("uv_before").eqNullSafe(F.col("uv_after")))


def nightly_log_run(spark: SparkSession, tables_dir: str, path: str | None = None, base: str | None = None,
                    run_time: datetime | None = None) -> DataFrame:
    """Take landed records and later cell writes into the stored table, then publish every day's report.

    A second run on the same inputs changes neither the table nor the report, which is written
    to ``<base>/<run stamp>``.  With no ``path`` the stored table is first built from
    ``log_rows`` in a new folder.  Keys without a real date are in no report.
    """
    shared_dir(spark)
    target = path
    if target is None:
        target = fresh_dir(spark, "stored_log")
        stored.build_log_table(_rows(spark, tables_dir), target)
    stored.insert_log_rows(feed.feed_to_wide_rows(_feed(spark, tables_dir)), target)
    stored.merge_cell_puts(spark, _cells(spark, tables_dir), target)
    rows = stored.read_stored_log(spark, target).withColumn("key_day", K.key_day_date("rowkey")).where(F.col("key_day").isNotNull())
    result = report.distinct_users(decode.decode_log(rows, keep=["key_day"]), ("key_day", *report.REPORT_KEYS)).checkpoint()
    write_text(result, base or fresh_dir(spark, "nightly_log_run"), run_time)
    return result
