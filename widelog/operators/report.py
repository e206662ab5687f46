"""Distinct-user reports over decoded log records.

Every exact count is ``count(DISTINCT userId)``.  Spark plans it as two aggregations around
two shuffles: first on (group keys, user), which spreads a hot group over many tasks and
removes repeats map-side, then on the group keys, where each task contributes at most one
partial count per group.  No group is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelog import schemas
from widelog.functions import keys as K
from widelog.functions.cells import cell_bytes, utf8_text
from widelog.functions.times import parse_event_time
from widelog.operators.decode import decode_log
from widelog.operators.scan import check_bounds, salted_range, salted_range_condition

REPORT_KEYS = ("appKey", "ccode", "scene")


def distinct_users(records: DataFrame, keys: Sequence[str] = REPORT_KEYS, user: str = "userId",
                   name: str = "uv") -> DataFrame:
    """Exact distinct non-NULL ``user`` per group; NULL keys form groups apart from ``''``."""
    return records.groupBy(*keys).agg(F.count_distinct(F.col(user)).alias(name))


def uv_report(rows: DataFrame, start: str, stop: str) -> DataFrame:
    """Distinct users per app, channel and scene over one salted key range."""
    return distinct_users(decode_log(salted_range(rows, start, stop)))


def uv_report_by_type(rows: DataFrame, start: str, stop: str) -> DataFrame:
    """The report split further by event type."""
    return distinct_users(decode_log(salted_range(rows, start, stop)), (*REPORT_KEYS, "type"))


def uv_report_hourly(rows: DataFrame, start: str, stop: str) -> DataFrame:
    """The report per hour of write time (the key's ``yyMMddHH``)."""
    kept = salted_range(rows, start, stop).withColumn("key_hour", K.key_hour("rowkey"))
    return distinct_users(decode_log(kept, keep=["key_hour"]), ("key_hour", *REPORT_KEYS))


def uv_report_rollup(rows: DataFrame, start: str, stop: str) -> DataFrame:
    """Distinct users at every level of app > channel > scene, each level counted afresh.

    ``level`` is 3 for (app, channel, scene) down to 0 for the grand total; columns outside
    a level are NULL, and a NULL inside a level is a real value told apart by ``level``.
    """
    # The rollup copies its input once per level; reducing events to distinct (group, user)
    # pairs first (a map-side aggregate) makes that four copies of pairs, not of events.
    pairs = decode_log(salted_range(rows, start, stop)).select(*REPORT_KEYS, "userId").distinct()
    return (pairs.rollup(*REPORT_KEYS)
            .agg(F.count_distinct("userId").alias("uv"), F.grouping_id().alias("gid"))
            .select((F.lit(3) - F.bit_count("gid")).cast("int").alias("level"),
                    *REPORT_KEYS, "uv"))


def top_scenes_per_app(rows: DataFrame, start: str, stop: str, k: int = 3) -> DataFrame:
    """Per app, the ``k`` scenes with the most distinct users (ties: scene ascending, NULL last).

    The rank filter lets Spark keep only the top ``k`` per app in each task before the
    window's shuffle, so a large app never moves all of its scenes.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    per_scene = distinct_users(decode_log(salted_range(rows, start, stop)), ("appKey", "scene"))
    order = Window.partitionBy("appKey").orderBy(F.col("uv").desc(), F.col("scene").asc_nulls_last())
    return (per_scene.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("appKey", F.col("rank").cast("int"), "scene", "uv"))


def _valid_day_records(rows: DataFrame) -> DataFrame:
    kept = rows.where(K.valid_key("rowkey")).withColumn("key_day", K.key_day_date("rowkey"))
    return decode_log(kept, keep=["key_day"])


def uv_daily_by_app(rows: DataFrame) -> DataFrame:
    """Daily events and distinct users per app, by day of write time, over valid keys."""
    return (_valid_day_records(rows).groupBy("key_day", "appKey")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("uv")))


def new_users_per_day(rows: DataFrame) -> DataFrame:
    """Per app and day: distinct users, and how many of them are seen for the first time.

    Each (app, user) pair is reduced to its distinct days first, so the window that finds a
    user's first day holds at most one row per day, however active the user is.
    """
    seen = (_valid_day_records(rows).where(F.col("userId").isNotNull())
            .select("appKey", "userId", "key_day").distinct())
    first = Window.partitionBy("appKey", "userId")
    flagged = seen.withColumn("is_new", F.col("key_day") == F.min("key_day").over(first))
    return (flagged.groupBy("appKey", "key_day")
            .agg(F.count(F.lit(1)).alias("active"),
                 F.count_if("is_new").alias("new")))


def approx_users(user: str = "userId", lg_k: int = 14):
    """Estimated distinct non-NULL users: a DataSketches HLL sketch per group (``2**lg_k`` buckets).

    A sketch counts exactly while its group is small and switches to the HyperLogLog
    estimate (relative standard error about ``1.04 / sqrt(2**lg_k)``, 0.8% at the default)
    as it grows, so memory stays bounded per group.  Sketches merge map-side and across
    micro-batches.  Each id is prefixed before sketching because the sketch skips empty
    strings, while ``''`` is a user here; the prefix keeps distinct ids distinct.
    """
    marked = F.concat(F.lit("u"), F.col(user))
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)).cast("double")


def approx_distinct_users(rows: DataFrame, start: str, stop: str, lg_k: int = 14) -> DataFrame:
    """The report with estimated distinct counts (see :func:`approx_users`)."""
    records = decode_log(salted_range(rows, start, stop))
    return records.groupBy(*REPORT_KEYS).agg(approx_users("userId", lg_k).alias("uv_estimate"))


def uv_report_event_time(rows: DataFrame, start: datetime | str, stop: datetime | str) -> DataFrame:
    """The report over an event-time interval ``[start, stop)`` instead of a key range.

    Every row takes part whatever its key; rows whose event time is missing or unreadable
    are left out.  Bounds are zone-less times (``datetime`` or ISO text).
    """
    lo, hi = _as_datetime(start), _as_datetime(stop)
    if lo >= hi:
        raise ValueError(f"start {lo} must be before stop {hi}")
    span = (hi - lo) // timedelta(microseconds=1)
    # One reference to the parsed time: "0 <= offset < span" written as two comparisons would
    # make the filter parse every row's time twice.
    offset = F.timestamp_diff("MICROSECOND", F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"),
                              parse_event_time("time"))
    return distinct_users(decode_log(rows).where(F.floor(offset / F.lit(span)) == 0))


def _as_datetime(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


#: Window bounds that are sent to every task at once, some 30 MB.
BOUNDS = 1_000_000


def _last_at_or_below(key: Column, bounds: Sequence[str]) -> Column:
    """The place in the sorted ``bounds`` of the last one not above ``key``, else -1.

    A binary search: as many comparisons as the number of bounds has binary digits, whatever
    they are.  The bounds are one constant of the plan, split once and not for each row.
    """
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(max(1, len(bounds).bit_length())))))
    search = lambda b: F.aggregate(steps, F.lit(-1), lambda at, step: F.when(F.get(b, at + step) <= key, at + step).otherwise(at))
    return F.element_at(F.transform(F.array(F.split(F.lit(",".join(bounds)), ",")), search), 1)


def uv_report_per_window(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """The report once per key range of ``windows``, in one job; windows may overlap.

    Overlapping windows would copy every event once per window it falls in.  Instead, all
    window bounds together cut the key space into elementary intervals, inside each of which
    window membership is constant.  Each row finds its one interval by binary search; rows are
    reduced to distinct (interval, group, user) with a map-side aggregate, and only those are
    spread to the windows holding their interval.  Empty or reversed windows give no rows.
    Windows with more bounds than a task should hold are reported in several passes.
    """
    usable = windows.where(F.col("start_row") < F.col("stop_row")).select(
        "window_id", F.col("start_row").cast("binary").alias("start_row"), F.col("stop_row").cast("binary").alias("stop_row"))
    points = usable.select(F.explode(F.array("start_row", "stop_row")).alias("b")).distinct()
    if (n := points.count()) > BOUNDS:
        passes = 1 + 2 * n // BOUNDS
        part = F.pmod(F.xxhash64("window_id", "start_row", "stop_row"), F.lit(passes))
        return reduce(DataFrame.unionByName, (uv_report_per_window(rows, usable.where(part == k)) for k in range(passes)))
    place = points.select("b", (F.row_number().over(Window.orderBy("b")) - 1).alias("i"))
    membership = (usable.join(place.toDF("start_row", "from"), "start_row").join(place.toDF("stop_row", "to"), "stop_row")
                  .select("window_id", F.explode(F.sequence("from", F.col("to") - 1)).alias("i")))
    # Hexadecimal digits sort like the bytes they stand for.
    bounds = sorted(r[0] for r in points.select(F.hex("b")).collect())
    keyed = decode_log(rows.where(K.valid_key("rowkey")),
                       {k: v for k, v in schemas.LOG_CELLS.items() if k in (*REPORT_KEYS, "userId")},
                       keep=[_last_at_or_below(F.hex(K.key_rest("rowkey")), bounds).alias("i")])
    spread = keyed.distinct().join(membership, "i")
    return distinct_users(spread, ("window_id", *REPORT_KEYS)).select("window_id", *REPORT_KEYS, "uv")


def user_retention(rows: DataFrame) -> DataFrame:
    """Per app and first day, how many users were active again ``days_later`` days after it."""
    seen = (_valid_day_records(rows).where(F.col("userId").isNotNull() & F.col("key_day").isNotNull())
            .select("appKey", "userId", "key_day").distinct())
    first = F.min("key_day").over(Window.partitionBy("appKey", "userId"))
    return (seen.withColumn("first_day", first)
            .groupBy("appKey", "first_day", F.date_diff("key_day", "first_day").alias("days_later"))
            .agg(F.count(F.lit(1)).alias("users")))


def channel_attribution(rows: DataFrame, goal: str = "pay") -> DataFrame:
    """Per app and channel, the users whose first row names the channel, and how many reached ``goal``.

    The first row is that of the lowest key after the salt.  Each user is reduced to one row
    map-side, however active.
    """
    records = decode_log(rows.where(K.valid_key("rowkey")), keep=[
        K.key_rest("rowkey").alias("rest"), K.key_salt("rowkey").alias("salt")])
    users = (records.where(F.col("userId").isNotNull()).groupBy("appKey", "userId")
             .agg(F.min(F.struct("rest", "salt", "ccode"))["ccode"].alias("ccode"),
                  F.coalesce(F.bool_or(F.col("type") == goal), F.lit(False)).alias("reached")))
    return users.groupBy("appKey", "ccode").agg(F.count(F.lit(1)).alias("users"), F.count_if("reached").alias("converted"))


def uv_report_current(rows: DataFrame, puts: DataFrame, start: str, stop: str) -> DataFrame:
    """The report over the table as it stands once later cell writes are applied.

    Only keys inside the range can change the result, so both inputs are cut to the range
    first (pushed to the scans).  Of either side only the four cells of the report are kept,
    and the puts are reduced to the newest of each before they are joined.
    """
    check_bounds(start, stop)
    names = {k: v for k, v in schemas.LOG_CELLS.items() if k in (*REPORT_KEYS, "userId")}
    cell = F.concat_ws(":", "family", "qualifier")
    old = rows.where(salted_range_condition(rows, start, stop)).select(
        "rowkey", *(cell_bytes(v).alias(f"old_{k}") for k, v in names.items()))
    new = puts.where(salted_range_condition(puts, start, stop)).groupBy("rowkey").agg(
        *(F.max(F.when(cell == v, F.struct("version", "value")))["value"].alias(f"new_{k}") for k, v in names.items()))
    current = old.join(new, "rowkey", "full_outer").select(
        *(utf8_text(F.coalesce(f"new_{k}", f"old_{k}")).alias(k) for k in names))
    return distinct_users(current)
