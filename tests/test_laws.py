"""Relations between the reports, checked on the sf0.01 tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from widelog.operators.decode import decode_log
from widelog.plans import batch
from widelog.sources.tables import read_log_rows

WEEK = ("250310000000", "250317000000")


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def _by_group(df, value):
    return {(r.appKey, r.ccode, r.scene): r[value] for r in df.collect()}


def test_users_by_type_bracket_the_report(spark, tables):
    report = _by_group(batch.batch_uv_report(spark, tables, *WEEK), "uv")
    largest, total = defaultdict(int), defaultdict(int)
    for r in batch.uv_report_by_type(spark, tables, *WEEK).collect():
        key = (r.appKey, r.ccode, r.scene)
        largest[key] = max(largest[key], r.uv)
        total[key] += r.uv
    assert report.keys() == largest.keys()
    assert all(largest[k] <= uv <= total[k] for k, uv in report.items())


def test_one_hour_range_equals_the_hourly_report(spark, tables):
    hour = ("250312200000", "250312210000")
    hourly = {(r.appKey, r.ccode, r.scene): r.uv for r in batch.uv_report_hourly(spark, tables, *hour).collect()}
    assert hourly and hourly == _by_group(batch.batch_uv_report(spark, tables, *hour), "uv")


def test_rollup_levels_nest(spark, tables):
    levels = defaultdict(dict)
    for r in batch.uv_report_rollup(spark, tables, *WEEK).collect():
        levels[r.level][(r.appKey, r.ccode, r.scene)[:r.level]] = r.uv
    for level in (0, 1, 2):
        children = defaultdict(list)
        for key, uv in levels[level + 1].items():
            children[key[:level]].append(uv)
        for key, uv in levels[level].items():
            assert max(children[key]) <= uv <= sum(children[key])


def test_report_counts_every_row_once(spark, tables):
    rows = read_log_rows(spark, f"{tables}/log_rows.parquet")
    sizes = decode_log(rows).groupBy("appKey", "ccode", "scene").agg(F.count(F.lit(1)).alias("n"))
    uv = batch.agg_distinct_users(spark, tables)
    joined = uv.join(sizes, [uv[c].eqNullSafe(sizes[c]) for c in ("appKey", "ccode", "scene")], "inner")
    assert joined.count() == uv.count() == sizes.count()
    assert joined.where(F.col("uv") > F.col("n")).count() == 0
    assert sizes.agg(F.sum("n")).first()[0] == rows.count()


def test_new_users_sum_to_distinct_users(spark, tables):
    per_day = batch.new_users_per_day(spark, tables)
    assert per_day.where(F.col("new") > F.col("active")).count() == 0
    new_total = {r.appKey: r.total for r in per_day.groupBy("appKey").agg(F.sum("new").alias("total")).collect()}
    rows = read_log_rows(spark, f"{tables}/log_rows.parquet")
    from widelog.functions.keys import valid_key
    users = decode_log(rows.where(valid_key("rowkey"))).groupBy("appKey").agg(F.count_distinct("userId").alias("u"))
    assert new_total == {r.appKey: r.u for r in users.collect() if r.u}


def test_salt_counts_sum_to_the_salted_range(spark, tables):
    counts = batch.salt_bucket_counts(spark, tables, *WEEK)
    assert counts.count() == 256
    assert counts.agg(F.sum("rows")).first()[0] == batch.scan_salted_range(spark, tables, *WEEK).count()


def test_quarantine_and_valid_rows_partition_the_table(spark, tables):
    quarantined = batch.rowkey_quarantine(spark, tables).count()
    valid = batch.build_log_table(spark, tables).count()
    assert quarantined + valid == read_log_rows(spark, f"{tables}/log_rows.parquet").count()


def test_dedupe_is_idempotent(spark, data_dir):
    from widelog.operators.feed import dedupe_feed
    from widelog.sources.tables import read_login_feed
    feed = read_login_feed(spark, f"{data_dir}/odd/login_feed.parquet")
    once = dedupe_feed(feed)
    assert once.count() == feed.select("appKey", "ccode", "scene", "type", "userId", "time").distinct().count()
    assert sorted(map(repr, dedupe_feed(once).collect())) == sorted(map(repr, once.collect()))


def test_every_reported_lag_exceeds_the_threshold(spark, tables):
    from datetime import timedelta
    late = batch.late_records(spark, tables, threshold=timedelta(hours=2))
    assert late.count() > 0
    assert late.where(F.col("lag_seconds") < 7200).count() == 0


def test_cell_profile_counts_partition_each_name(spark, tables):
    from widelog.functions.cells import is_valid_utf8_bytes
    rows = read_log_rows(spark, f"{tables}/log_rows.parquet")
    valid_non_empty = (rows.select(F.explode("cells").alias("cell", "raw"))
                       .where((F.octet_length("raw") > 0) & is_valid_utf8_bytes(F.col("raw")))
                       .groupBy("cell").count())
    profile = batch.cell_qualifier_profile(spark, tables).join(valid_non_empty, "cell", "left")
    for r in profile.collect():
        assert r.empty + (r["count"] or 0) + r.invalid_utf8 == r.cells


def test_sink_lines_have_at_least_five_commas(spark, tables):
    lines = batch.format_row(spark, tables)
    assert lines.where(F.length(F.regexp_replace("line", "[^,]", "")) < 5).count() == 0
