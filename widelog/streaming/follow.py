"""Following the log table as its cells are written, with the current record of every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widelog import schemas
from widelog.functions import keys as K
from widelog.operators.decode import decode_log
from widelog.operators.scan import check_bounds, salted_range
from widelog.session import fresh_dir
from widelog.sources.stored import build_log_table, merge_cell_puts, merge_rows, read_stored_log
from widelog.sources.tables import MAX_FILES_PER_TRIGGER, read_log_rows, stream_log_cells, table_path
from widelog.sources.updates import Updates
from widelog.streaming.runs import drain


def _writes(spark: SparkSession, work: str) -> Updates:
    return Updates(spark, f"{work}/writes", schemas.LOG_CELLS_SCHEMA)


def followed_records(spark: SparkSession, work: str, start: str | None = None, stop: str | None = None,
                     path: str | None = None) -> DataFrame:
    """The current record of every valid key in range, also while the job of ``work`` is running.

    Reads the stored table and merges the writes that it does not have yet.
    """
    kept = lambda rows: rows if (start, stop) == (None, None) else salted_range(rows, start, stop)
    rows, waiting = kept(read_stored_log(spark, path or f"{work}/stored")), _writes(spark, work).waiting()
    if waiting is not None:
        rows = merge_rows(rows, kept(waiting.where(K.valid_key("rowkey"))))
    return decode_log(rows, keep=["rowkey"]).select("rowkey", *schemas.LOG_FIELDS)


def run_stream_follow_log_table(spark: SparkSession, tables_dir: str, start: str | None = None, stop: str | None = None,
                                path: str | None = None, work: str | None = None, trigger: dict | None = None,
                                max_files: int = MAX_FILES_PER_TRIGGER, merge_every: int = 50) -> DataFrame:
    """Take cell writes into the stored log table as they arrive; return the record of every key in range.

    The highest version of a cell wins, so late, repeated and reordered writes, and batches that
    run again after a failure, change nothing.  Each batch is kept beside the table; every
    ``merge_every`` batches, and when the run ends, they are merged into the days they touch.
    With no ``path`` the stored table is first built from ``log_rows`` in the work folder.
    ``work`` and ``trigger`` as in :mod:`widelog.streaming.feed`.
    """
    if (start, stop) != (None, None):
        check_bounds(start, stop)
    work = work or fresh_dir(spark, "stream_follow_log_table")
    target, writes = path or f"{work}/stored", _writes(spark, work)
    if writes.merged() is None:
        if path is None:
            build_log_table(read_log_rows(spark, table_path(tables_dir, "log_rows")), target)
        writes.note_merged(-1)

    def merge(last: int) -> None:
        merge_cell_puts(spark, writes.waiting(), target)
        writes.note_merged(last)

    last = [writes.merged()]

    def take(batch: DataFrame, batch_id: int) -> None:
        # Kept as it came: the merge takes the newest version of each cell, so one shuffle does for all batches.
        writes.add(batch, batch_id)
        last[0] = batch_id
        if batch_id - writes.merged() >= merge_every:
            merge(batch_id)

    cells = stream_log_cells(spark, tables_dir, max_files=max_files)
    drain(cells.writeStream.foreachBatch(take), f"{work}/checkpoint", trigger=trigger)
    if writes.waiting() is not None:
        merge(last[0])
    return followed_records(spark, work, start, stop, path)
