
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import log_row, wide_rows
from widelog.functions import keys as K
from widelog.operators import scan

START, STOP = "181111000000", "181111010000"

# Keys and users are made up for the test; the flag says whether the key is in range.
EDGE_ROWS = [
    (log_row("00|181111000000", "a", "c1", "s1", "u1"), True),
    (log_row("0a|181111003000|x", "a", "c1", "s1", "u1"), True),
    (log_row("ff|181111005959|x", "a", "c1", "s1", "u2"), True),
    (log_row("10|181111010000", "a", "c1", "s1", "u3"), False),
    (log_row("10|181111010000|x", "a", "c1", "s1", "u4"), False),
    (log_row("10|181110235959|x", "a", "c1", "s1", "u5"), False),
    (log_row("0A|181111003000|x", "a", "c1", "s1", "u6"), False),
    (log_row("zz|181111003000|x", "a", "c1", "s1", "u7"), False),
    (log_row("11_181111003000|x", "a", "c1", "s1", "u8"), False),
    (log_row("20|181111001000|x", "a", None, "s1", "u1"), True),
    (log_row("21|181111001000|x", "a", "", "s1", "u1"), True),
    (log_row("22|181111001000|x", "b", "c1", "s1", None), True),
    (log_row("23|181111001000|x", "a", "c1", "s1", ""), True),
    (log_row("24|181111001000|x", "a", "c1", "s1", "U1"), True),
    (log_row("25|181111001000|x", "应用", "c,2", "s1", "u1"), True),
]


def test_salted_range_keeps_exactly_the_edge_rows(spark):
    rows = wide_rows(spark, [r for r, _ in EDGE_ROWS])
    got = {bytes(r.rowkey).decode() for r in scan.salted_range(rows, START, STOP).collect()}
    want = {key for (key, _), keep in EDGE_ROWS if keep}
    assert got == want


def test_bounds_are_checked_before_reading():
    import pytest
    for start, stop in [(None, STOP), (START, None), (STOP, START), (START, START)]:
        with pytest.raises((ValueError, TypeError)):
            scan.check_bounds(start, stop)


def test_salts_of_buckets(spark):
    got = spark.createDataFrame([(0,), (10,), (255,)], "b int").select(K.salt_of_bucket("b")).collect()
    assert [r[0] for r in got] == ["00", "0a", "ff"]
    key = spark.range(1).select(K.salted_rowkey(F.lit(10), F.lit("181111000000")).alias("k")).first().k
    assert bytes(key) == b"0a|181111000000"


def test_quarantine_reasons(spark):
    from widelog.operators.quality import rowkey_quarantine
    rows = wide_rows(spark, [("0A|2503", {}), ("zz|2503", {}), ("11_2503", {}), ("ab", {}),
                             ("250304170745|000000010722", {}), ("0a|2503", {})])
    got = {r.rowkey: r.reason for r in rowkey_quarantine(rows).collect()}
    assert got == {"0A|2503": "bad_salt", "zz|2503": "bad_salt", "11_2503": "bad_separator",
                   "ab": "bad_separator", "250304170745|000000010722": "bad_separator"}


_alphabet = st.sampled_from(list(b"0189afAFz|_"))


@settings(max_examples=25, deadline=None)
@given(keys=st.lists(st.lists(_alphabet, min_size=0, max_size=8).map(bytes), min_size=1, max_size=40),
       bounds=st.tuples(st.lists(st.sampled_from(list(b"0189a|")), max_size=4).map(bytes),
                        st.lists(st.sampled_from(list(b"0189a|")), max_size=4).map(bytes)))
def test_salted_range_equals_union_of_256_byte_ranges(spark, keys, bounds):
    start, stop = sorted(bounds)
    if start == stop:
        return
    start, stop = start.decode(), stop.decode()
    rows = wide_rows(spark, [(k, {}) for k in set(keys)])
    got = {bytes(r.rowkey) for r in scan.salted_range(rows, start, stop).collect()}
    want = set()
    for salt in K.SALTS:
        lo, hi = f"{salt}|{start}".encode(), f"{salt}|{stop}".encode()
        want |= {k for k in set(keys) if lo <= k < hi}
    assert got == want


def test_rowkey_range_orders_unsigned_bytes(spark):
    keys = [b"0A|1", b"0a|1", b"0a", b"0a|\xff", b"0b"]
    rows = wide_rows(spark, [(k, {}) for k in keys])
    got = {bytes(r.rowkey) for r in scan.rowkey_range(rows, b"0a", b"0a|\xff").collect()}
    assert got == {b"0a", b"0a|1"}


def test_rebuilt_keys_equal_the_originals(spark, data_dir):
    from widelog.plans import batch
    keys = batch.salted_rowkey(spark, f"{data_dir}/sf0.01")
    assert keys.count() > 0
    assert keys.where(F.col("rowkey") != F.col("rebuilt")).count() == 0
    assert keys.where((F.col("bucket") < 0) | (F.col("bucket") > 255)).count() == 0
