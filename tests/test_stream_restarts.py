"""Stateful stream jobs stopped and restarted from their checkpoint between two input files."""

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from widelog import schemas
from widelog.operators.feed import dedupe_feed, feed_to_wide_rows
from widelog.sources.stored import STORED_SCHEMA
from widelog.sources.tables import stream_login_feed
from widelog.streaming import feed as jobs
from widelog.streaming.runs import drain, end_input, feed_with_end_marker, open_control

T0 = datetime(2025, 3, 3, 10, 0)

# Made-up feed: a record re-sent 5 minutes later (across the two files), an exact repeat,
# NULL and empty fields, and arrivals spread over three hours.
FIRST = [
    ("a", "c", "1", "login_in", "u1", "2025-03-03T10:00", T0),
    ("a", "c", "1", "login_in", "u1", "2025-03-03T10:00", T0),
    ("a", None, "1", "pay", "u2", "2025-03-03T10:10", T0 + timedelta(minutes=10)),
    ("b", "c", "", "click", "", "2025-03-03T09:00", T0 + timedelta(minutes=50)),
    (None, "c", "2", "login_in", None, "bad time", T0 + timedelta(minutes=55)),
]
SECOND = [
    ("a", "c", "1", "login_in", "u1", "2025-03-03T10:00", T0 + timedelta(minutes=58)),
    ("a", "c", "1", "login_in", "u3", "2025-03-03T11:20", T0 + timedelta(hours=1, minutes=20)),
    ("b", "c", "", "click", "u4", "2025-03-03T07:00", T0 + timedelta(hours=2, minutes=5)),
]


def _write(spark, folder, rows):
    spark.createDataFrame(rows, schemas.LOGIN_FEED).coalesce(1).write.mode("append").parquet(folder)


def _windowed(spark, scratch, build):
    folder, control, out, chk = (f"{scratch}/{p}" for p in ("feed", "control", "out", "chk"))
    open_control(spark, control)

    def once():
        marked = feed_with_end_marker(spark, stream_login_feed(spark, folder, name="*"), control)
        drain(build(marked).writeStream.format("parquet").outputMode("append"), chk, out)

    _write(spark, folder, FIRST)
    once()
    _write(spark, folder, SECOND)
    once()
    end_input(spark, control)
    once()
    return out


def test_dedupe_stream_across_restart_keeps_first_arrival(spark, scratch):
    out = _windowed(spark, scratch, jobs.dedupe_stream)
    got = Counter(tuple(r) for r in spark.read.schema(schemas.LOGIN_FEED).parquet(out).collect())
    both = spark.createDataFrame(FIRST + SECOND, schemas.LOGIN_FEED)
    want = Counter(tuple(r) for r in dedupe_feed(both).collect())
    assert got == want


def test_hourly_stream_across_restart_emits_each_hour_once(spark, scratch):
    out = _windowed(spark, scratch, jobs.hourly_users)
    got = Counter(tuple(r) for r in spark.read.schema(jobs.HOURLY_SCHEMA).parquet(out).collect())
    both = spark.createDataFrame(FIRST + SECOND, schemas.LOGIN_FEED)
    want = Counter(tuple(r) for r in both.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "appKey")
                  .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("uv")).collect())
    assert got == want


def test_ingest_stream_across_restart_writes_each_row_once(spark, scratch):
    folder, control, out, chk = (f"{scratch}/{p}" for p in ("feed", "control", "stored", "chk"))
    open_control(spark, control)

    def once():
        marked = feed_with_end_marker(spark, stream_login_feed(spark, folder, name="*"), control)
        rows = jobs.ingest_stream(marked)
        drain(rows.writeStream.format("parquet").outputMode("append").partitionBy("kind", "key_day"), chk, out)

    _write(spark, folder, FIRST)
    once()
    _write(spark, folder, SECOND)
    once()
    end_input(spark, control)
    once()
    got = spark.read.schema(STORED_SCHEMA).parquet(out).select("rowkey", "cells").collect()
    both = spark.createDataFrame(FIRST + SECOND, schemas.LOGIN_FEED)
    want = feed_to_wide_rows(both).collect()
    assert len(got) == len(want) == len(FIRST) + len(SECOND) - 1
    assert {bytes(r.rowkey): r.cells for r in got} == {bytes(r.rowkey): r.cells for r in want}


def test_late_split_across_restart(spark, scratch):
    folder, out, chk = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/chk"

    def once():
        result = jobs.mark_late(stream_login_feed(spark, folder, name="*"))
        drain(result.writeStream.format("parquet").outputMode("append").partitionBy("late"), chk, out)

    _write(spark, folder, FIRST)
    once()
    _write(spark, folder, SECOND)
    once()
    once()
    rows = spark.read.schema(jobs.LATE_SCHEMA).parquet(out).collect()
    assert len(rows) == len(FIRST) + len(SECOND)
    late = {(r.appKey, r.userId) for r in rows if r.late}
    assert late == {("b", ""), ("b", "u4")}
    assert spark.read.parquet(f"{out}/late=true").count() == 2


def test_feed_to_stored_table_to_range_poll(spark, scratch):
    from widelog.sources.stored import stream_stored_log
    from widelog.streaming.poll import poll_range
    folder, control, stored_path = f"{scratch}/feed", f"{scratch}/control", f"{scratch}/stored"
    open_control(spark, control)
    _write(spark, folder, FIRST + SECOND)
    end_input(spark, control)
    marked = feed_with_end_marker(spark, stream_login_feed(spark, folder, name="*"), control)
    drain(jobs.ingest_stream(marked).writeStream.format("parquet").outputMode("append")
          .partitionBy("kind", "key_day"), f"{scratch}/ingest_chk", stored_path)

    def follow():
        decoded = poll_range(stream_stored_log(spark, stored_path), "250303", "250304")
        drain(decoded.writeStream.format("parquet"), f"{scratch}/poll_chk", f"{scratch}/out")
        return Counter(tuple(r) for r in spark.read.schema(schemas.LOG_RECORD).parquet(f"{scratch}/out").collect())

    got = follow()
    want = Counter(tuple(r[:6]) for r in spark.createDataFrame(FIRST + SECOND, schemas.LOGIN_FEED).distinct().collect())
    assert got == want
    assert follow() == want
