"""Feeds out of order, a file a batch: no row is left out, or the job fails for good."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from widelog import schemas
from widelog.operators.feed import feed_to_wide_rows
from widelog.streaming import feed

T0 = datetime(2025, 3, 12, 10)
# Made-up records of four hours, one a file.
ROWS = [("a", "c", "1", "login_in", f"u{i % 4}", "2025-03-12T09:30", T0 + timedelta(minutes=25 * i)) for i in range(9)]


def landed(spark, folder, rows):
    for row in rows:
        spark.createDataFrame([row], schemas.LOGIN_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/login_feed.parquet")


def test_shuffled_feed_gives_the_batch_result(spark, scratch):
    rows = [*ROWS, ROWS[0]]
    random.Random(5).shuffle(rows)
    landed(spark, scratch, rows)
    table = spark.createDataFrame(rows, schemas.LOGIN_FEED)
    hours = table.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "appKey").agg(F.count("*").alias("n"), F.count_distinct("userId").alias("uv"))
    want = {tuple(r) for r in hours.collect()}
    assert {tuple(r) for r in feed.run_stream_uv_hourly(spark, scratch, max_files=1).collect()} == want
    assert {tuple(r) for r in feed.run_stream_approx_uv_hourly(spark, scratch, max_files=1).collect()} == want
    stored = feed.run_stream_ingest_login_feed(spark, scratch, max_files=1).collect()
    assert sorted(bytes(r.rowkey) for r in stored) == sorted(bytes(r.rowkey) for r in feed_to_wide_rows(table).collect())


def test_a_lost_row_fails_the_run_and_its_retry(spark, scratch):
    landed(spark, scratch, [ROWS[0], *ROWS[5:8], ROWS[1], ROWS[8]])
    keep = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    # The loss is older than all progress that Spark remembers.
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        for _ in range(2):
            with pytest.raises(RuntimeError, match="after their window was closed"):
                feed.run_stream_uv_hourly(spark, scratch, lateness="0 seconds", max_files=1, work=f"{scratch}/work")
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", keep)
