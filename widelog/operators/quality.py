"""Data-quality checks over wide rows: malformed keys, unusable records, late writes, cell profiles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelog import schemas
from widelog.functions import keys as K
from widelog.functions.cells import cell_bytes, cell_text, is_valid_utf8_bytes, utf8_text
from widelog.functions.times import parse_event_time
from widelog.operators.decode import decode_log


def rowkey_quarantine(rows: DataFrame) -> DataFrame:
    """Rows whose key is not ``<lower-case hex><lower-case hex>|...``, with the reason.

    ``bad_separator`` when byte 3 is missing or not ``|``, else ``bad_salt``.
    """
    third = F.substring("rowkey", 3, 1)
    reason = (F.when((F.length("rowkey") < 3) | (third != K.bytes_lit("|")), F.lit("bad_separator"))
              .otherwise(F.lit("bad_salt")))
    return (rows.where(~K.valid_key("rowkey"))
            .select(utf8_text(F.col("rowkey")).alias("rowkey"), reason.alias("reason")))


def normalize_event_time(rows: DataFrame) -> DataFrame:
    """Per row: the key, the raw ``ext:time`` text, the parsed event time and the key's time."""
    time_text = decode_log(rows, {"time_text": schemas.LOG_CELLS["time"]}, keep_rowkey=True,
                           keep=[K.key_time("rowkey").alias("key_time")])
    return time_text.select("rowkey", "time_text",
                            parse_event_time("time_text").alias("event_time"), "key_time")


def late_records(rows: DataFrame, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Records written more than ``threshold`` after their event time, with the lag in seconds."""
    limit_us = int(threshold / timedelta(microseconds=1))
    # Both times come out of a one-element ``inline``.  A filter cannot be pushed below a
    # generator, so the parsing stays in its own compiled projection; inlined into the filter,
    # the two parsers made one predicate too large for the JVM to compile (twice as slow).
    times = rows.select(utf8_text(F.col("rowkey")).alias("rowkey"), F.inline(F.array(F.struct(
        parse_event_time(cell_text(schemas.LOG_CELLS["time"])).alias("event_time"),
        K.key_time("rowkey").alias("key_time")))))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("key_time"))
    return (times.where(lag_us > F.lit(limit_us))
            .select("rowkey", "event_time", "key_time",
                    F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


def log_record_validation(rows: DataFrame) -> DataFrame:
    """One row per (key, problem) for records a report would count wrongly or not at all."""
    cells = schemas.LOG_CELLS
    raw = rows.select("rowkey", *[cell_bytes(cell).alias(name) for name, cell in cells.items()])
    any_invalid = F.lit(False)
    for name in cells:
        any_invalid = any_invalid | F.coalesce(~is_valid_utf8_bytes(F.col(name)), F.lit(False))
    event_time = parse_event_time(utf8_text(F.col("time")))
    checks = [
        ("missing_app", F.col("appKey").isNull()),
        ("missing_user", F.col("userId").isNull()),
        ("empty_user", F.coalesce(F.octet_length("userId") == 0, F.lit(False))),
        ("invalid_utf8", any_invalid),
        ("bad_time", F.col("time").isNotNull() & event_time.isNull()),
        ("missing_time", F.col("time").isNull()),
    ]
    # Explode every candidate and drop the misses afterwards: a lambda filter on the array
    # would take the whole step out of generated code.
    candidates = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (raw.select(utf8_text(F.col("rowkey")).alias("rowkey"), F.explode(candidates).alias("problem"))
            .where(F.col("problem").isNotNull()))


def cell_qualifier_profile(rows: DataFrame) -> DataFrame:
    """Per cell name over all rows: occurrences, empty values, invalid UTF-8, longest value.

    One partial aggregate per task and cell name before the shuffle, so a common cell name
    never concentrates its rows in one task.
    """
    entries = rows.select(F.explode("cells").alias("cell", "raw"))
    return (entries.groupBy("cell")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count_if(F.octet_length("raw") == 0).alias("empty"),
                 F.count_if(~is_valid_utf8_bytes(F.col("raw"))).alias("invalid_utf8"),
                 F.max(F.octet_length("raw")).cast("int").alias("max_bytes")))
