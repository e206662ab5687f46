"""Following the log table as it grows.

Two ways to follow a growing table of wide rows:

* incremental (:func:`poll_range`): a file stream over the table's folder; every new file is
  read once, its in-range rows decoded and appended.  Needs an append-only folder.
* snapshot (:func:`poll_snapshots`): a tick stream whose every tick re-reads the whole range
  from scratch and emits all of its rows again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog import schemas
from widelog.functions.text import format_row
from widelog.operators.decode import decode_log
from widelog.operators.scan import check_bounds, salted_range
from widelog.plans.batch import DEFAULT_START, DEFAULT_STOP
from widelog.session import fresh_dir
from widelog.sinks.text import run_folder
from widelog.sources.tables import read_log_rows, stream_log_rows, table_path
from widelog.streaming.runs import drain, started

RECORD = schemas.LOG_FIELDS


def poll_range(rows: DataFrame, start: str, stop: str) -> DataFrame:
    """Decoded log records of the in-range rows of a (streaming) table of wide rows."""
    return decode_log(salted_range(rows, start, stop))


def write_batch_text(folder: str, records: str):
    """A ``foreachBatch`` writer: each batch as text lines under ``folder`` and as records.

    Output goes to ``batch_id=<id>`` subfolders written in overwrite mode, so a batch that
    is replayed after a failure replaces its own output instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select(format_row(*RECORD).alias("value")).write.mode("overwrite").text(
                f"{folder}/batch_id={batch_id}")
            batch.write.mode("overwrite").parquet(f"{records}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def run_stream_poll_range_text(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                               stop: str = DEFAULT_STOP, base: str | None = None,
                               run_time: datetime | None = None, work: str | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Follow ``log_rows`` as it grows: append in-range rows as text, once each.

    Lines go to ``<base>/<run stamp>``; the decoded records are kept beside them and
    returned.  ``work`` and ``trigger`` as in :mod:`widelog.streaming.feed`.
    """
    check_bounds(start, stop)
    work = work or fresh_dir(spark, "stream_poll_range_text")
    folder = run_folder(base or f"{work}/text", run_time or started(spark, work))
    records = f"{work}/records"
    decoded = poll_range(stream_log_rows(spark, tables_dir), start, stop)
    drain(decoded.writeStream.foreachBatch(write_batch_text(folder, records)), f"{work}/checkpoint", trigger=trigger)
    return (spark.read.schema(schemas.LOG_RECORD).option("recursiveFileLookup", "true")
            .parquet(records))


def poll_snapshots(spark: SparkSession, path: str, start: str, stop: str, out: str,
                   checkpoint: str, polls: int = 2, interval: str = "1 second") -> None:
    """Poll ``polls`` times: each poll re-reads the whole range of the table at ``path``.

    A ``rate-micro-batch`` stream supplies one tick per micro-batch; each tick's
    ``foreachBatch`` reads the table anew, so files added between polls are seen, and writes
    every decoded in-range row to ``<out>/poll=<batch id>``.  Restarting with the same
    checkpoint continues the numbering.
    """
    check_bounds(start, stop)
    done: list[int] = []

    def snapshot(ticks: DataFrame, batch_id: int) -> None:
        if len(done) >= polls:
            return
        current = poll_range(read_log_rows(spark, path), start, stop)
        current.write.mode("overwrite").parquet(f"{out}/poll={batch_id}")
        done.append(batch_id)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    query = (ticks.writeStream.foreachBatch(snapshot)
             .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start())
    try:
        while len(done) < polls:
            query.awaitTermination(0.2)
            if query.exception():
                raise query.exception()
    finally:
        query.stop()


SNAPSHOT_SCHEMA = ("appKey STRING, ccode STRING, scene STRING, type STRING, "
                                "userId STRING, time STRING, poll BIGINT")


def run_stream_poll_range_snapshot(spark: SparkSession, tables_dir: str,
                                   start: str = DEFAULT_START, stop: str = DEFAULT_STOP,
                                   polls: int = 2) -> DataFrame:
    """Poll the range of ``log_rows`` ``polls`` times; every poll emits every decoded row."""
    work = fresh_dir(spark, "stream_poll_range_snapshot")
    poll_snapshots(spark, table_path(tables_dir, "log_rows"), start, stop, f"{work}/out",
                   f"{work}/checkpoint", polls)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{work}/out")
