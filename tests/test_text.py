from datetime import datetime

from pyspark.sql import functions as F

from widelog.functions.text import format_event_time, format_log, format_row, run_stamp
from widelog.functions.times import parse_event_time


def test_event_time_text_drops_zero_fraction_then_zero_seconds(spark):
    df = spark.createDataFrame([(datetime(2018, 11, 11),), (datetime(2018, 11, 11, 0, 0, 5),),
                                (datetime(2018, 11, 11, 0, 0, 0, 120000),),
                                (datetime(2018, 11, 11, 0, 5, 0, 999999),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(format_event_time("ts")).collect()]
    assert got == ["2018-11-11T00:00", "2018-11-11T00:00:05", "2018-11-11T00:00:00.120",
                   "2018-11-11T00:05:00.999"]


def test_row_text_prints_null_and_keeps_commas(spark):
    df = spark.createDataFrame([("a", None, "", 3), ("应用", "c,2", "s1", 1)], "a string, b string, c string, n long")
    got = [r[0] for r in df.select(format_row("a", "b", "c", "n")).collect()]
    assert got == ["a,null,,3", "应用,c,2,s1,1"]


def test_log_text_is_in_constructor_order(spark):
    df = spark.createDataFrame([("a1", None, "1001", "login_in", "", "2025-03-04T10:22")],
                               "appKey string, ccode string, scene string, type string, userId string, time string")
    assert df.select(format_log()).first()[0] == "Log(2025-03-04T10:22, a1, null, 1001, login_in, )"


def test_run_stamp():
    assert run_stamp(datetime(2018, 11, 11, 0, 0, 5)) == "2018_11_11T00_00_05"


def test_event_time_parsing(spark):
    cases = {
        "2025-03-04T10:22": datetime(2025, 3, 4, 10, 22),
        "2025-03-04T10:22:33": datetime(2025, 3, 4, 10, 22, 33),
        "2025-03-04T10:22:33.120": datetime(2025, 3, 4, 10, 22, 33, 120000),
        "2025-03-04 10:22:33": datetime(2025, 3, 4, 10, 22, 33),
        "1741083753120": datetime(2025, 3, 4, 10, 22, 33, 120000),
        "0000-00-00 00:00:00": None,
        "2025-02-30T00:00": None,
        " 2025-03-04T10:22": None,
        "2025-03-04T10:22:33.12": None,
        "174108375312": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_event_time("t").alias("p")).collect()}
    assert got == cases
    assert str(df.select(parse_event_time("t")).schema[0].dataType) == "TimestampNTZType()"
    assert df.select(F.lit(1)).count() == len(cases)


def test_arrival_text_and_ingest_keys_ignore_session_zone(spark):
    from widelog import schemas
    from widelog.operators.feed import feed_event_time_text, feed_to_wide_rows
    instant = datetime(2025, 3, 3, 23, 30, 5, 120999)
    feed = spark.createDataFrame([("a", None, "1", "t", "u", "x", instant)], schemas.LOGIN_FEED)
    before_text = feed_event_time_text(feed).first().text
    before_key = bytes(feed_to_wide_rows(feed).first().rowkey)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert feed_event_time_text(feed).first().text == before_text == "2025-03-03T23:30:05.120"
        assert bytes(feed_to_wide_rows(feed).first().rowkey) == before_key
        assert before_key[3:16] == b"250303233005|"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
