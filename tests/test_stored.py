from pyspark.sql import functions as F

from helpers import log_row, wide_rows
from widelog import schemas
from widelog.operators import report, scan
from widelog.sources import stored


def _cells(spark, rows):
    return spark.createDataFrame([(bytearray(k.encode()), f, q, v, bytearray(x.encode())) for k, f, q, v, x in rows],
                                 schemas.LOG_CELLS_SCHEMA)


def _table(df):
    return {bytes(r.rowkey): {k: bytes(v) for k, v in r.cells.items()} for r in df.collect()}


def test_build_sets_aside_malformed_keys_and_prunes(spark, scratch):
    rows = wide_rows(spark, [log_row("01|250310010000|1", "a", "c", "s", "u"),
                             log_row("0A|250310010000|2", "a", "c", "s", "u"),
                             log_row("02|250311010000|3", "a", "c", "s", "v")])
    stored.build_log_table(rows, scratch)
    kept = stored.read_stored_log(spark, scratch)
    assert {r.key_day for r in kept.collect()} == {"250310", "250311"}
    assert [bytes(r.rowkey) for r in stored.read_quarantine(spark, scratch).collect()] == [b"0A|250310010000|2"]
    ranged = scan.salted_range(kept, "250311", "250312")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "key_day" in plan and "PushedFilters" in plan
    assert [bytes(r.rowkey) for r in ranged.collect()] == [b"02|250311010000|3"]
    stored.build_log_table(rows, scratch)
    assert stored.read_stored(spark, scratch).count() == 3


def test_merge_puts_newest_wins_and_is_idempotent(spark, scratch):
    rows = wide_rows(spark, [log_row("01|250310010000|1", "a", "c", "s", "u"),
                             log_row("02|250311010000|2", "b", "c", "s", "v"),
                             ("zz|250310|3", {"ext:appKey": "q"})])
    stored.build_log_table(rows, scratch)
    # Made-up cell writes: stale and newer versions, an empty value, a decoy family and a new key.
    puts = _cells(spark, [("01|250310010000|1", "ext", "userId", 5, "stale"),
                          ("01|250310010000|1", "ext", "userId", 7, "new"),
                          ("01|250310010000|1", "meta", "appKey", 9, "decoy"),
                          ("01|250310010000|1", "ext", "scene", 6, ""),
                          ("03|250312010000|9", "ext", "appKey", 4, "n"),
                          ("zz|250310|3", "ext", "appKey", 2, "r")])
    stored.merge_cell_puts(spark, puts, scratch)
    first = _table(stored.read_stored(spark, scratch).select("rowkey", "cells"))
    row = first[b"01|250310010000|1"]
    assert row["ext:userId"] == b"new" and row["ext:appKey"] == b"a" and row["meta:appKey"] == b"decoy"
    assert row["ext:scene"] == b""
    assert first[b"03|250312010000|9"] == {"ext:appKey": b"n"}
    assert first[b"zz|250310|3"] == {"ext:appKey": b"r"}
    assert first[b"02|250311010000|2"]["ext:appKey"] == b"b"
    stored.merge_cell_puts(spark, puts, scratch)
    assert _table(stored.read_stored(spark, scratch).select("rowkey", "cells")) == first
    current = {tuple(r) for r in report.uv_report_current(rows, puts, "250310", "250313").collect()}
    assert ("a", "c", "", 1) in current and ("n", None, None, 0) in current
    assert stored.read_stored(spark, scratch).where(F.col("kind") == "log").count() == 3


def test_report_from_stored_layout_equals_raw(spark, data_dir, scratch):
    from widelog.sources.tables import read_log_rows
    raw = read_log_rows(spark, f"{data_dir}/sf0.01/log_rows.parquet")
    stored.build_log_table(raw, scratch)
    kept = stored.read_stored_log(spark, scratch)
    for start, stop in [("250310000000", "250317000000"), ("250312", "250313"), ("250312235959", "250313000001")]:
        want = {tuple(r) for r in report.uv_report(raw, start, stop).collect()}
        assert {tuple(r) for r in report.uv_report(kept, start, stop).collect()} == want
    assert stored.read_stored(spark, scratch).count() == raw.count()


def test_range_jobs_read_the_stored_layout_alike(spark, data_dir, scratch):
    from widelog.plans import batch
    tables = f"{data_dir}/sf0.01"
    batch.build_log_table(spark, tables, path=f"{scratch}/stored")
    for job in (batch.batch_uv_report, batch.uv_report_hourly, batch.uv_report_rollup,
                batch.salt_bucket_counts, batch.scan_salted_range):
        raw = {tuple(r) for r in job(spark, tables).collect()}
        assert {tuple(r) for r in job(spark, tables, stored_path=f"{scratch}/stored").collect()} == raw


def test_report_after_merging_puts_into_the_stored_table(spark, data_dir, scratch):
    from widelog.plans import batch
    tables = f"{data_dir}/sf0.01"
    path = f"{scratch}/stored"
    batch.build_log_table(spark, tables, path=path)
    batch.apply_cell_puts(spark, tables, path=path)
    for start, stop in [("250310000000", "250317000000"), ("250329", "250331")]:
        from_store = {tuple(r) for r in batch.batch_uv_report(spark, tables, start, stop, stored_path=path).collect()}
        current = {tuple(r) for r in batch.uv_report_current(spark, tables, start, stop).collect()}
        assert from_store == current


def test_merge_leaves_untouched_days_alone(spark, scratch):
    import os
    rows = wide_rows(spark, [log_row("01|250310010000|1", "a", "c", "s", "u"),
                             log_row("02|250311010000|2", "b", "c", "s", "v")])
    stored.build_log_table(rows, scratch)

    def files(day):
        folder = f"{scratch}/kind=log/key_day={day}"
        return {(f, os.path.getmtime(f"{folder}/{f}")) for f in os.listdir(folder) if f.endswith(".parquet")}

    before_untouched, before_touched = files("250311"), files("250310")
    # A made-up cell write touching only 10 March.
    puts = _cells(spark, [("01|250310010000|1", "ext", "userId", 5, "w")])
    stored.merge_cell_puts(spark, puts, scratch)
    assert files("250311") == before_untouched
    assert files("250310") != before_touched


def test_only_rows_that_may_match_are_set_apart_for_a_join(spark):
    rows = spark.range(20000).selectExpr("id", "if(id % 100 = 0, null, concat('k', id)) AS name")
    keys = spark.range(0, 20000, 50).selectExpr("concat('k', id) AS name").union(spark.sql("SELECT CAST(NULL AS STRING)"))
    perhaps, others = (part.collect() for part in stored._apart(rows, keys, "name"))
    assert sorted(r.id for r in perhaps + others) == list(range(20000))
    assert {i for i in range(0, 20000, 50) if i % 100} <= {r.id for r in perhaps}
    assert len(perhaps) < 3000
    # With less room than the keys need, more rows are set apart, but no match is lost.
    many = spark.range(0, 20000, 2).selectExpr("concat('k', id) AS name")
    perhaps, others = (part.collect() for part in stored._apart(rows, many, "name", most=1))
    assert len(perhaps) + len(others) == 20000 and {i for i in range(0, 20000, 2) if i % 100} <= {r.id for r in perhaps}
