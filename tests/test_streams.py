import pytest
from pyspark.errors import AnalysisException

from helpers import log_row, wide_rows
from widelog import schemas
from widelog.streaming import feed as feed_jobs
from widelog.streaming.poll import poll_range
from widelog.streaming.runs import drain
from widelog.sources.tables import stream_log_rows, stream_login_feed


def _feed_file(spark, folder, rows):
    spark.createDataFrame(rows, schemas.LOGIN_FEED).coalesce(1).write.mode("append").parquet(folder)


def test_poll_range_reads_each_new_file_once_across_restarts(spark, scratch):
    src, out, chk = f"{scratch}/src", f"{scratch}/out", f"{scratch}/chk"
    first = wide_rows(spark, [log_row(f"0{i}|250310000000|{i}", "a", "c", "s", f"u{i}") for i in range(3)]
                      + [log_row("0A|250310000000|x", "a", "c", "s", "bad")])
    first.coalesce(1).write.parquet(src)

    def run():
        decoded = poll_range(stream_log_rows(spark, src, name="*"), "250310", "250311")
        drain(decoded.writeStream.format("parquet"), chk, out)
        return spark.read.schema(schemas.LOG_RECORD).parquet(out).count()

    assert run() == 3
    wide_rows(spark, [log_row(f"1{i}|250310000000|{i}", "a", "c", "s", "u") for i in range(2)]) \
        .coalesce(1).write.mode("append").parquet(src)
    assert run() == 5
    assert run() == 5


def test_updating_sql_is_rejected(spark, scratch):
    from datetime import datetime
    _feed_file(spark, f"{scratch}/feed", [("a", "c", "s", "t", "u", "x", datetime(2025, 3, 3))])
    result = feed_jobs.sql_append(stream_login_feed(spark, f"{scratch}/feed", name="*"),
                                  "SELECT appKey, count(*) AS n FROM log GROUP BY appKey")
    with pytest.raises(AnalysisException):
        drain(result.writeStream.format("parquet").outputMode("append"), f"{scratch}/chk", f"{scratch}/out")


def test_running_report_never_double_counts_across_restarts(spark, scratch):
    from datetime import datetime, timedelta
    t0 = datetime(2025, 3, 3)
    # Made-up feed: repeats and re-sent copies of the same users across two files.
    one = [("a", "c", "s", "t", "u1", "x", t0), ("a", "c", "s", "t", "u1", "x", t0),
           ("a", "c", "s", "t", None, "x", t0), ("b", None, "", "t", "", "x", t0)]
    two = [("a", "c", "s", "t", "u1", "x", t0 + timedelta(minutes=5)), ("a", "c", "s", "t", "u2", "x", t0),
           ("z", "c", "s", "t", None, "x", t0)]
    folder, out, chk = f"{scratch}/feed", f"{scratch}/updates", f"{scratch}/chk"

    def write_updates(batch, batch_id):
        from pyspark.sql import functions as F
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{out}/batch_id={batch_id}")

    def run():
        result = feed_jobs.running_report(stream_login_feed(spark, folder, name="*"))
        drain(result.writeStream.outputMode("update").foreachBatch(write_updates), chk)
        return {tuple(r) for r in feed_jobs.current_report(spark, out).collect()}

    _feed_file(spark, folder, one)
    assert run() == {("a", "c", "s", 1), ("b", None, "", 1)}
    _feed_file(spark, folder, two)
    assert run() == {("a", "c", "s", 2), ("b", None, "", 1), ("z", "c", "s", 0)}
    assert run() == {("a", "c", "s", 2), ("b", None, "", 1), ("z", "c", "s", 0)}


def test_text_stream_sink_appends_once_per_row(spark, scratch):
    from datetime import datetime
    from widelog.sinks.text import write_text_stream
    folder = f"{scratch}/feed"
    # Made-up records for the test.
    _feed_file(spark, folder, [("a", None, "s", "t", "u", "x", datetime(2025, 3, 3)),
                               ("a", None, "s", "t", "u", "x", datetime(2025, 3, 3))])
    stamp = datetime(2018, 11, 11, 0, 0, 5)

    def run():
        records = stream_login_feed(spark, folder, name="*").select(*schemas.LOG_FIELDS)
        write_text_stream(records, f"{scratch}/text", f"{scratch}/chk", stamp,
                          {"availableNow": True}).awaitTermination()
        return sorted(r.value for r in spark.read.text(f"{scratch}/text/2018_11_11T00_00_05").collect())

    assert run() == ["a,null,s,t,u,x", "a,null,s,t,u,x"]
    _feed_file(spark, folder, [("b", "c,1", "", "t", None, "y", datetime(2025, 3, 3))])
    assert run() == ["a,null,s,t,u,x", "a,null,s,t,u,x", "b,c,1,,t,null,y"]
    assert run() == ["a,null,s,t,u,x", "a,null,s,t,u,x", "b,c,1,,t,null,y"]


def test_batch_text_writer_replaces_a_replayed_batch(spark, scratch):
    from widelog.streaming.poll import write_batch_text
    batch = spark.createDataFrame([("a", None, "1", "t", "u", "x"), ("b", "c,2", "", "t", "", None)],
                                  schemas.LOG_RECORD)
    write = write_batch_text(f"{scratch}/text", f"{scratch}/records")
    write(batch, 0)
    write(batch, 1)
    write(batch, 1)  # a batch replayed after a failure
    lines = sorted(r.value for r in spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/text").collect())
    assert lines == sorted(["a,null,1,t,u,x", "b,c,2,,t,,null"] * 2)
    records = spark.read.schema(schemas.LOG_RECORD).option("recursiveFileLookup", "true").parquet(f"{scratch}/records")
    assert records.count() == 4


def test_snapshot_polls_repeat_every_row_and_see_new_files(spark, scratch):
    from widelog.streaming.poll import SNAPSHOT_SCHEMA, poll_snapshots
    table, out, chk = f"{scratch}/table", f"{scratch}/out", f"{scratch}/chk"
    wide_rows(spark, [log_row(f"0{i}|250310000000|{i}", "a", "c", "s", f"u{i}") for i in range(3)]) \
        .coalesce(1).write.parquet(table)
    poll_snapshots(spark, table, "250310", "250311", out, chk, polls=1, interval="100 milliseconds")
    wide_rows(spark, [log_row(f"1{i}|250310000000|{i}", "a", "c", "s", "u") for i in range(2)]) \
        .coalesce(1).write.mode("append").parquet(table)
    poll_snapshots(spark, table, "250310", "250311", out, chk, polls=1, interval="100 milliseconds")
    sizes = sorted(r["count"] for r in spark.read.schema(SNAPSHOT_SCHEMA).parquet(out).groupBy("poll").count().collect())
    assert sizes == [3, 5]


def test_late_flag_boundaries(spark):
    from datetime import datetime

    from widelog.streaming.feed import mark_late
    arrival = datetime(2025, 3, 3, 12, 0, 0)
    # Made-up records: exactly one hour, one microsecond more, unreadable and epoch-millisecond times.
    rows = [("a", "u", "2025-03-03T11:00", arrival), ("b", "u", "2025-03-03T10:59:59.999", arrival),
            ("c", "u", "bad", arrival), ("d", "u", "1741003200000", arrival), ("e", "u", None, arrival)]
    feed = spark.createDataFrame([(a, None, None, None, u, t, r) for a, u, t, r in rows], schemas.LOGIN_FEED)
    got = {r.appKey: r.late for r in mark_late(feed).collect()}
    assert got == {"a": False, "b": True, "c": False, "d": False, "e": False}
