"""Landed log records (the login feed): render, de-duplicate and turn into salted wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelog import schemas
from widelog.functions.text import format_event_time, format_log, format_row
from widelog.functions.times import utc_wall_time

RECORD = schemas.LOG_FIELDS


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per distinct six-field record (NULL equals NULL), keeping the first arrival.

    ``min`` is a partial aggregate, so repeats are collapsed map-side before the shuffle.
    """
    return feed.groupBy(*RECORD).agg(F.min("received_at").alias("received_at"))


def feed_lines(feed: DataFrame, fields: Sequence[str] = RECORD) -> DataFrame:
    """Each record as the comma-joined line the text sinks write."""
    return feed.select(format_row(*fields).alias("line"))


def feed_log_text(feed: DataFrame) -> DataFrame:
    """Each record in the log class's text form, ``Log(time, appKey, ...)``."""
    return feed.select(format_log().alias("text"))


def feed_event_time_text(feed: DataFrame) -> DataFrame:
    """``received_at`` as UTC wall time rendered the way the stream generator prints times."""
    return feed.select("received_at", format_event_time(utc_wall_time("received_at")).alias("text"))


def feed_to_wide_rows(feed: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Turn log records into wide rows with salted keys; exact repeats (all columns) count once.

    Key: ``<salt>|<yyMMddHHmmss of received_at, UTC>|<suffix>``.  Salt and suffix come from a
    SHA-256 of the whole record (all seven columns, NULLs told apart from ``''``), so the key
    is deterministic -- a retried task writes the same keys -- spreads rows evenly over the
    256 salts, and, with distinct records, is unique.  One ``ext`` cell per non-NULL field,
    ``ccode`` stored as ``ext:channelCode``; ``''`` is stored as empty bytes.
    """
    distinct = feed.dropDuplicates() if deduplicate else feed
    digest = F.sha2(F.to_json(F.struct(*RECORD, F.unix_micros("received_at").alias("us"))), 256)
    when = F.date_format(utc_wall_time("received_at"), "yyMMddHHmmss")
    rowkey = F.concat(F.substring(digest, 1, 2), F.lit("|"), when, F.lit("|"),
                      F.substring(digest, 3, 24)).cast("binary")
    empty = F.create_map().cast("map<string,binary>")
    cells = F.map_concat(*[
        F.when(F.col(field).isNotNull(), F.create_map(F.lit(cell), F.encode(F.col(field), "UTF-8")))
        .otherwise(empty)
        for field, cell in schemas.LOG_CELLS.items()
    ])
    return distinct.select(rowkey.alias("rowkey"), cells.alias("cells"))
