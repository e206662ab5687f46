"""New users are reported once, whatever the batches; all records are made up."""

from datetime import datetime, timedelta

from helpers import log_row, wide_rows

from widelog import schemas
from widelog.streaming.newcomers import run_stream_new_users

T0 = datetime(2025, 3, 12, 10)


def test_each_new_user_once_across_restarts(spark, scratch):
    wide_rows(spark, [log_row("00|250310|1", "a", "c", "s", "old"), log_row("0A|x", None, "c", "s", "odd"), log_row("01|250310|2", "b", "c", "s", None)]).write.parquet(f"{scratch}/log_rows.parquet")
    rows = [("a", "c1", "new"), ("a", "c2", "old"), (None, "c1", "odd"), (None, "c1", "new"), ("b", None, "old"), ("a", "c3", "new"), ("a", "c1", None), ("a", "c1", ""), ("b", "c9", "old")]
    feed = [(app, channel, "1", "login_in", user, "x", T0 + timedelta(minutes=i)) for i, (app, channel, user) in enumerate(rows)]
    found = []
    for part in (feed[:3], feed[3:]):
        for row in part:
            spark.createDataFrame([row], schemas.LOGIN_FEED).coalesce(1).write.mode("append").parquet(f"{scratch}/login_feed.parquet")
        found.append({tuple(r) for r in run_stream_new_users(spark, scratch, work=f"{scratch}/work", max_files=2).collect()})
    want = {("a", "new", "c1", T0), (None, "new", "c1", T0 + timedelta(minutes=3)), ("b", "old", None, T0 + timedelta(minutes=4)), ("a", "", "c1", T0 + timedelta(minutes=7))}
    assert found == [{("a", "new", "c1", T0)}, want]
    again = run_stream_new_users(spark, scratch, work=f"{scratch}/work")
    assert again.count() == 4 and {tuple(r) for r in run_stream_new_users(spark, scratch).collect()} == want
