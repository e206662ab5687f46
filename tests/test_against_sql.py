"""Jobs against the same results stated in DuckDB SQL, at sf0.01 and on the odd-rows tables
(NULLs, repeated rows and repeated keys)."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from widelog.plans import batch
from widelog.plans import batch_sql as q
from widelog.streaming.follow import run_stream_follow_log_table
from widelog.streaming.newcomers import run_stream_new_users

CASES = {
    "batch_uv_report": (batch.batch_uv_report, q.DISTINCT_USERS_IN_KEY_RANGE),
    "agg_distinct_users": (batch.agg_distinct_users, q.DISTINCT_USERS_ALL_ROWS),
    "uv_report_rollup": (batch.uv_report_rollup, q.DISTINCT_USERS_ROLLUP),
    "uv_report_per_window": (batch.uv_report_per_window, q.DISTINCT_USERS_PER_WINDOW),
    "uv_report_current": (batch.uv_report_current, q.DISTINCT_USERS_AFTER_PUTS),
    "new_users_per_day": (batch.new_users_per_day, q.NEW_USERS_PER_DAY),
    "top_scenes_per_app": (batch.top_scenes_per_app, q.TOP_THREE_SCENES_PER_APP),
    "normalize_event_time": (batch.normalize_event_time, q.EVENT_AND_KEY_TIMES),
    "log_record_validation": (batch.log_record_validation, q.RECORD_PROBLEMS),
    "project_log": (batch.project_log, q.DECODED_RECORDS),
    "scan_latest_cells": (batch.scan_latest_cells, q.NEWEST_CELL_VERSIONS),
    "cell_qualifier_profile": (batch.cell_qualifier_profile, q.CELL_NAME_PROFILE),
    "salt_bucket_counts": (batch.salt_bucket_counts, q.ROWS_PER_SALT_IN_KEY_RANGE),
    "dedupe_login_feed": (batch.dedupe_login_feed, q.FIRST_ARRIVAL_PER_RECORD),
    "channel_overlap": (batch.channel_overlap, q.USERS_OF_CHANNEL_PAIRS),
    "event_funnel": (batch.event_funnel, q.USERS_PER_FUNNEL_STEP),
    "peak_active_users": (batch.peak_active_users, q.PEAK_USERS_PER_DAY),
    "nightly_log_run": (batch.nightly_log_run, q.DAILY_DISTINCT_USERS_OF_ALL_SOURCES),
    "stream_follow_log_table": (run_stream_follow_log_table, q.CURRENT_RECORDS),
    "stream_new_users": (run_stream_new_users, q.FIRST_ARRIVALS_OF_UNKNOWN_USERS),
    "format_event_time": (batch.format_event_time, q.ARRIVAL_TIME_TEXT),
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in ["log_rows", "log_cells", "login_feed", "scan_windows"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(data_dir):
    return _duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_dir, name, tables):
    job, sql = CASES[name]
    folder = f"{data_dir}/{tables}"
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in _duck(folder).execute(sql).fetchall())
    assert got == want


def test_estimates_within_five_percent(spark, duck, data_dir):
    exact = {tuple(r[:3]): r[3] for r in duck.execute(q.DISTINCT_USERS_IN_KEY_RANGE).fetchall()}
    approx = {(r.appKey, r.ccode, r.scene): r.uv_estimate
              for r in batch.approx_distinct_users(spark, f"{data_dir}/sf0.01").collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_stream_estimates_within_five_percent(spark, duck, data_dir):
    from widelog.streaming.feed import run_stream_approx_uv_hourly
    exact = {(_norm(r[0]), r[1]): (r[2], r[3]) for r in duck.execute(q.HOURLY_USERS_BY_ARRIVAL).fetchall()}
    got = {(r.hour, r.appKey): (r.events, r.uv_estimate)
           for r in run_stream_approx_uv_hourly(spark, f"{data_dir}/sf0.01").collect()}
    assert got.keys() == exact.keys()
    for key, (events, uv) in exact.items():
        assert got[key][0] == events and abs(got[key][1] - uv) <= 0.05 * uv
