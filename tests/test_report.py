from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import log_row, wide_rows
from test_keys import EDGE_ROWS, START, STOP
from widelog.operators import report
from widelog.sinks.text import write_text


def _lines(df):
    return sorted(r[0] for r in df.collect())


def test_report_on_edge_rows(spark, scratch):
    rows = wide_rows(spark, [r for r, _ in EDGE_ROWS])
    result = report.uv_report(rows, START, STOP)
    folder = write_text(result, scratch, datetime(2018, 11, 11, 0, 0, 5))
    assert folder.endswith("/2018_11_11T00_00_05")
    got = _lines(spark.read.text(folder))
    assert got == sorted(["a,c1,s1,4", "a,null,s1,1", "a,,s1,1", "b,c1,s1,0", "应用,c,2,s1,1"])
    with pytest.raises(Exception):
        write_text(result, scratch, datetime(2018, 11, 11, 0, 0, 5))


def test_empty_range_gives_no_rows(spark):
    rows = wide_rows(spark, [r for r, _ in EDGE_ROWS])
    assert report.uv_report(rows, "190101000000", "190102000000").count() == 0


def _rows(spark):
    # Made-up rows: two apps, a NULL app, a NULL channel and a user seen on two days.
    return wide_rows(spark, [
        log_row("01|250310010000|1", "a", "c1", "s1", "u1"),
        log_row("02|250310013000|2", "a", "c1", "s2", "u2"),
        log_row("03|250310020000|3", "a", "c2", "s1", "u1"),
        log_row("04|250311020000|4", "a", None, "s1", "u3"),
        log_row("05|250311030000|5", None, "c1", "s3", "u1"),
        log_row("06|250311030000|6", "b", "c1", "s1", None),
        log_row("07|250311040000|7", "a", "c1", "s2", "u1", type_="pay"),
    ])


def test_rollup_levels_count_afresh(spark):
    got = {(r.level, r.appKey, r.ccode, r.scene): r.uv
           for r in report.uv_report_rollup(_rows(spark), "250310", "250312").collect()}
    assert got[(0, None, None, None)] == 3
    assert got[(1, "a", None, None)] == 3
    assert got[(1, None, None, None)] == 1
    assert got[(2, "a", "c1", None)] == 2
    assert got[(2, "a", None, None)] == 1
    assert got[(3, "a", "c1", "s2")] == 2
    assert got[(1, "b", None, None)] == 0


def test_hourly_and_by_type(spark):
    hourly = report.uv_report_hourly(_rows(spark), "250310", "250312")
    hours = {r.key_hour for r in hourly.collect()}
    assert datetime(2025, 3, 10, 1) in hours and len(hours) == 5
    by_type = {(r.appKey, r.ccode, r.scene, r.type): r.uv
               for r in report.uv_report_by_type(_rows(spark), "250310", "250312").collect()}
    assert by_type[("a", "c1", "s2", "pay")] == 1 and by_type[("a", "c1", "s2", "login_in")] == 1


def test_top_scenes_rank_without_gaps(spark):
    got = [(r.appKey, r.rank, r.scene, r.uv) for r in
           report.top_scenes_per_app(_rows(spark), "250310", "250312", k=2).orderBy("appKey", "rank").collect()]
    assert got == [(None, 1, "s3", 1), ("a", 1, "s1", 2), ("a", 2, "s2", 2), ("b", 1, "s1", 0)]


def test_daily_and_new_users(spark):
    daily = {(str(r.key_day), r.appKey): (r.events, r.uv) for r in report.uv_daily_by_app(_rows(spark)).collect()}
    assert daily[("2025-03-10", "a")] == (3, 2)
    new = {(r.appKey, str(r.key_day)): (r.active, r.new) for r in report.new_users_per_day(_rows(spark)).collect()}
    assert new[("a", "2025-03-10")] == (2, 2)
    assert new[("a", "2025-03-11")] == (2, 1)
    assert ("b", "2025-03-11") not in new


def test_per_window_matches_single_runs(spark):
    rows = _rows(spark)
    windows = spark.createDataFrame(
        [(1, "250310", "250311", "d1"), (2, "250310", "250312", "both"), (3, "250312", "250312", "empty"),
         (4, "250311", "250310", "reversed")], "window_id long, start_row string, stop_row string, label string")
    got = report.uv_report_per_window(rows, windows)
    for wid, lo, hi in [(1, "250310", "250311"), (2, "250310", "250312")]:
        mine = {tuple(r)[1:] for r in got.where(F.col("window_id") == wid).collect()}
        single = {tuple(r) for r in report.uv_report(rows, lo, hi).collect()}
        assert mine == single
    assert got.where(F.col("window_id") >= 3).count() == 0


def test_approx_within_five_percent(spark):
    # Made-up users: 3000 distinct ids in one group, 10 in another, none in a third.
    rows = wide_rows(spark, [log_row(f"{i % 256:02x}|250310000000|{i}", "a", "c", "s", f"user-{i}") for i in range(3000)]
                     + [log_row(f"00|250310000001|{i}", "b", "c", "s", f"u{i % 10}") for i in range(50)]
                     + [log_row("00|250310000002|x", "z", "c", "s", None)])
    exact = {r.appKey: r.uv for r in report.uv_report(rows, "250310", "250311").collect()}
    approx = {r.appKey: r.uv_estimate for r in report.approx_distinct_users(rows, "250310", "250311").collect()}
    assert approx["z"] == 0
    for app, n in exact.items():
        assert abs(approx[app] - n) <= 0.05 * n


def test_per_window_equals_single_runs_without_nested_loops(spark):
    rows = _rows(spark)
    bounds = [(i, f"2503{10 + i % 2}", f"2503{11 + i % 3}{i % 10}") for i in range(12)]
    windows = spark.createDataFrame([(*b, "w") for b in bounds], "window_id long, start_row string, stop_row string, label string")
    found = report.uv_report_per_window(rows, windows)
    want = {(w, *r) for w, lo, hi in bounds for r in report.uv_report(rows, lo, hi).collect()}
    assert {tuple(r) for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_retention_and_attribution(spark):
    # Made-up users: u1 comes back after two days and pays, u2 comes once by two channels.
    made = [("01|250310000000|1", "c1", "u1", "login_in"), ("00|250310000001|1", "c2", "u1", "click"), ("05|250312000000|1", None, "u1", "pay"),
            ("02|250311000000|2", None, "u2", "login_in"), ("01|250311000000|2", "c1", "u2", "login_in"), ("0A|250301000000|2", "c9", "u2", "pay"),
            ("03|x", "c1", "u3", "pay"), ("04|250311000000|4", "c1", None, "pay")]
    rows = wide_rows(spark, [log_row(k, "a", c, "s", u, t) for k, c, u, t in made])
    kept = {(str(r.first_day), r.days_later, r.users) for r in report.user_retention(rows).collect()}
    assert kept == {("2025-03-10", 0, 1), ("2025-03-10", 2, 1), ("2025-03-11", 0, 1)}
    assert {(r.ccode, r.users, r.converted) for r in report.channel_attribution(rows).collect()} == {("c1", 3, 2)}


def test_per_window_handles_undated_rows_and_bounds(spark):
    # Made-up keys: date-led rests, rests that are not dates, and one that sorts between days.
    keys = ["01|250310010000|1", "02|250311230000|2", "03|abcdef|3", "04|2503x9|4", "05|250399|5",
            "06|250312000001|6", "07|2503|7"]
    rows = wide_rows(spark, [log_row(k, f"app{i % 2}", "c", "s", f"u{i}") for i, k in enumerate(keys)])
    bounds = [(1, "250310", "250312"), (2, "abc", "abd"), (3, "2503", "2504"), (4, "250311", "250400"),
              (5, "250312000000", "250312000002"), (6, "", "zzz")]
    windows = spark.createDataFrame([(w, lo, hi, "w") for w, lo, hi in bounds],
                                    "window_id long, start_row string, stop_row string, label string")
    got = {tuple(r) for r in report.uv_report_per_window(rows, windows).collect()}
    want = {}
    for i, key in enumerate(keys):
        rest = key[3:].encode()
        for w, lo, hi in bounds:
            if lo.encode() <= rest < hi.encode():
                want.setdefault((w, f"app{i % 2}", "c", "s"), set()).add(f"u{i}")
    assert got == {(*k, len(v)) for k, v in want.items()}


def test_estimates_on_a_large_group_and_an_empty_user(spark):
    from widelog import schemas
    # Made-up rows: 400,000 events of 150,000 distinct users in one group, and a group whose
    # only user is the empty string.
    big = spark.range(400_000).select(
        F.concat(F.lit("0a|250310000000|"), F.col("id").cast("string")).cast("binary").alias("rowkey"),
        F.create_map(F.lit("ext:appKey"), F.lit("big").cast("binary"),
                     F.lit("ext:userId"), F.concat(F.lit("user-"), (F.col("id") % 150_000).cast("string")).cast("binary"))
        .alias("cells"))
    empty = wide_rows(spark, [log_row("0b|250310000000|e", "e", None, None, "")])
    rows = big.unionByName(empty.select(*schemas.LOG_ROWS.fieldNames()))
    got = {r.appKey: r.uv_estimate for r in report.approx_distinct_users(rows, "250310", "250311").collect()}
    assert abs(got["big"] - 150_000) <= 0.05 * 150_000
    assert got["e"] == 1


def test_per_window_with_no_usable_windows_is_empty(spark):
    windows = spark.createDataFrame([(1, "250312", "250312", "empty"), (2, "250313", "250310", "reversed")],
                                    "window_id long, start_row string, stop_row string, label string")
    result = report.uv_report_per_window(_rows(spark), windows)
    assert result.count() == 0
    assert result.columns == ["window_id", "appKey", "ccode", "scene", "uv"]


def test_event_time_interval_bounds(spark):
    from datetime import datetime
    # Made-up records whose event times sit on and around the interval's edges.
    times = {"at_start": "2025-03-10T00:00", "before_start": "2025-03-09 23:59:59",
             "last_ms": "2025-03-16T23:59:59.999", "at_stop": "2025-03-17T00:00", "epoch_ms": "1741564800000",
             "unreadable": "2025-03-12 12:00", "missing": None}
    rows = wide_rows(spark, [log_row(f"0{i}|250320000000|{i}", name, "c", "s", "u", time=t)
                             for i, (name, t) in enumerate(times.items())])
    got = {r.appKey for r in report.uv_report_event_time(rows, datetime(2025, 3, 10), "2025-03-17 00:00:00").collect()}
    assert got == {"at_start", "last_ms", "epoch_ms"}
    with pytest.raises(ValueError):
        report.uv_report_event_time(rows, "2025-03-17", "2025-03-10")
