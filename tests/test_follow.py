"""Cell writes that come late, twice, reordered and in pieces give one table."""

import random

import pytest
from helpers import log_row, wide_rows
from pyspark.sql import functions as F

from widelog import schemas
from widelog.operators.report import uv_report
from widelog.operators.scan import cells_to_rows
from widelog.sources import stored
from widelog.streaming.feed import followed_report, run_stream_uv_report
from widelog.streaming.follow import followed_records, run_stream_follow_log_table

ROWS = [log_row(f"0{i}|2503{10 + i}120000|{i}", "a", "c", "s", f"u{i}") for i in range(4)] + [log_row("0A|250310|x", "a", "c", "s", "u")]
KEYS = ["00|250310120000|0", "01|250311120000|1", "0b|250312|new", "zz|250310|bad"]
# Made-up writes: five versions of three cells for old, new and malformed keys.
WRITES = [(k, "meta" if c == "appKey" else "ext", c, v, f"{c}{v}" if v != 3 else "") for k in KEYS for c in ("userId", "scene", "appKey") for v in range(1, 6) if (v + len(c)) % 5]


def cells(spark, writes):
    return spark.createDataFrame([(bytearray(k.encode()), f, q, v, bytearray(x.encode())) for k, f, q, v, x in writes], schemas.LOG_CELLS_SCHEMA)


def expected(writes):
    """Each valid key's fields by applying the writes in the order of their versions."""
    table = {k: dict(c) for k, c in ROWS}
    for k, f, q, v, x in sorted(writes, key=lambda w: w[3]):
        table.setdefault(k, {})[f"{f}:{q}"] = x
    return {(k, *(c.get(cell) for cell in schemas.LOG_CELLS.values())) for k, c in table.items() if k[:2] not in ("0A", "zz")}


def records(df):
    return {(bytes(r.rowkey).decode(), *r[1:]) for r in df.collect()}


def test_following_with_restarts_and_merges(spark, scratch):
    wide_rows(spark, ROWS).write.parquet(f"{scratch}/log_rows.parquet")
    writes = WRITES * 2
    random.Random(1).shuffle(writes)
    options = {"work": f"{scratch}/work", "max_files": 1, "merge_every": 2}
    for part in (writes[:30], writes[30:]):
        for i in range(0, len(part), 15):
            cells(spark, part[i : i + 15]).coalesce(1).write.mode("append").parquet(f"{scratch}/log_cells.parquet")
        found = run_stream_follow_log_table(spark, scratch, **options)
    assert found.columns == ["rowkey", *schemas.LOG_FIELDS] and records(found) == expected(WRITES) and found.count() == 5
    some = run_stream_follow_log_table(spark, scratch, "250311", "250313", **options)
    assert records(some) == {r for r in expected(WRITES) if "250311" <= r[0][3:] < "250313"}


def test_writes_are_read_before_they_are_merged(spark, scratch):
    from widelog.streaming.follow import _writes
    stored.build_log_table(wide_rows(spark, ROWS), f"{scratch}/stored")
    _writes(spark, scratch).note_merged(-1)
    assert records(followed_records(spark, scratch)) == expected([])
    _writes(spark, scratch).add(cells(spark, WRITES), 0)
    assert records(followed_records(spark, scratch)) == expected(WRITES)


def test_writes_are_shuffled_once_at_the_merge(spark, scratch):
    wide_rows(spark, ROWS).write.parquet(f"{scratch}/log_rows.parquet")
    cells(spark, WRITES).coalesce(1).write.parquet(f"{scratch}/log_cells.parquet")
    found = run_stream_follow_log_table(spark, scratch, work=f"{scratch}/work")
    kept = spark.read.schema(schemas.LOG_CELLS_SCHEMA).parquet(f"{scratch}/work/writes/after=-1/batch=0")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, cells(spark, WRITES).collect()))
    assert records(found) == expected(WRITES)
    plan = cells_to_rows(kept)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_put_batches_in_any_order_give_one_table(spark, scratch, seed):
    stored.build_log_table(wide_rows(spark, ROWS), scratch)
    writes = WRITES.copy()
    random.Random(seed).shuffle(writes)
    for part in (writes[:20], writes[20:], writes[10:25]):
        stored.merge_cell_puts(spark, cells(spark, part), scratch)
    newest = {(k, f"{f}:{q}"): (v, x) for k, f, q, v, x in sorted(WRITES, key=lambda w: w[3])}
    for row in stored.read_stored(spark, scratch).collect():
        key = bytes(row.rowkey).decode()
        old = {k: (None, v) for k, v in dict(ROWS).get(key, {}).items()}
        want = old | {c: v for (k, c), v in newest.items() if k == key}
        assert {k: (row.versions.get(k) if row.versions else None, bytes(v).decode()) for k, v in row.cells.items()} == want
        assert row.userId == want["ext:userId"][1]


def test_reports_read_only_their_columns(spark, scratch):
    stored.build_log_table(wide_rows(spark, ROWS), scratch)
    report = uv_report(stored.read_stored_log(spark, scratch), "250310", "250317")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<appKey:string,ccode:string,scene:string,userId:string" in plan and "cells" not in plan


def test_running_report_is_written_whole_now_and_then(spark, scratch):
    from datetime import datetime
    rows = [("a", "c", str(i % 2), "t", f"u{i % 3}", "x", datetime(2025, 3, 3, i)) for i in range(6)]
    for row in rows:
        spark.createDataFrame([row], schemas.LOGIN_FEED).coalesce(1).write.mode("append").parquet(f"{scratch}/login_feed.parquet")
    found = run_stream_uv_report(spark, scratch, work=f"{scratch}/work", merge_every=2, max_files=1)
    assert {tuple(r) for r in found.collect()} == {("a", "c", "0", 3), ("a", "c", "1", 3)}
    assert followed_report(spark, f"{scratch}/work").count() == 2
    assert spark.read.parquet(f"{scratch}/work/report").select(F.max("upto")).first()[0] >= 3
