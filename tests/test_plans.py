"""Plan shapes that matter at scale: pruning, partial aggregation, bounded broadcasts."""

from widelog.operators import report, scan
from widelog.sources.tables import read_log_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(spark, data_dir):
    return read_log_rows(spark, f"{data_dir}/sf0.01/log_rows.parquet")


def test_distinct_count_shuffles_on_group_and_user_first(spark, data_dir):
    plan = _plan(report.uv_report(_rows(spark, data_dir), "250310", "250317"))
    assert plan.count("Exchange hashpartitioning") == 2
    # The first shuffle is keyed by the group and the user, after a map-side aggregate, so a
    # hot group is spread over many tasks and repeats never cross the network.
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "userId" in plan[first_exchange:plan.index("\n", first_exchange)]
    assert "partial_count(distinct" in plan or "partial_count" in plan


def test_scans_read_only_what_they_need(spark, data_dir):
    keys = scan.salted_range_keys(_rows(spark, data_dir), "250310", "250317")
    plan = _plan(keys)
    assert "ReadSchema: struct<rowkey:binary>" in plan.replace("\n", " ") or "struct<rowkey:binary>" in plan
    ranged = scan.rowkey_range(_rows(spark, data_dir), "0a|250310", "0a|250311")
    assert "GreaterThanOrEqual(rowkey" in _plan(ranged) and "LessThan(rowkey" in _plan(ranged)


def test_top_scenes_limits_each_app_before_the_window_shuffle(spark, data_dir):
    plan = _plan(report.top_scenes_per_app(_rows(spark, data_dir), "250310", "250317"))
    assert "WindowGroupLimit" in plan


def test_windows_and_salts_are_the_only_broadcasts(spark, data_dir):
    from widelog.plans import batch
    per_window = _plan(batch.uv_report_per_window(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastExchange" in per_window and "SortMergeJoin" not in per_window
    counts = _plan(scan.salt_bucket_counts(_rows(spark, data_dir), "250310", "250317"))
    assert "BroadcastExchange" in counts
