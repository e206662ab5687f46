"""How many users are active at the same time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelog.functions.times import parse_event_time
from widelog.operators.decode import decode_log


def active_spells(rows: DataFrame, timeout: timedelta) -> DataFrame:
    """When each user was active: ``appKey, userId, since, until`` (exclusive), spells of a user never overlap.

    An event makes its user active until ``timeout`` later.  Events of one slot as long as the
    timeout always run into each other, so a slot is one spell, however many events it has, and
    can only overlap the next one.  Rows without a user or a readable event time are left out.
    """
    events = decode_log(rows).select("appKey", "userId", parse_event_time("time").alias("at")).where("userId IS NOT NULL AND at IS NOT NULL")
    slot = F.window("at", f"{timeout // timedelta(microseconds=1)} microseconds").alias("slot")
    spells = events.groupBy("appKey", "userId", slot).agg(F.min("at").alias("since"), F.max("at").alias("last"))
    following = F.lead("since").over(Window.partitionBy("appKey", "userId").orderBy("slot"))
    return spells.select("appKey", "userId", "since", F.least(F.col("last") + F.lit(timeout), following).alias("until"))


def peak_active_users(rows: DataFrame, timeout: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Per app and day, the most users active at one instant, and the first instant with that many.

    Users who came the day before and are still active count from midnight.  The running count
    is taken within each hour and carried on from hour to hour, so the log of a large app is
    never sorted in one task.
    """
    first_day, last_day = F.to_date("since"), F.to_date("until")
    # A change of zero at every midnight within a spell has the day's count start there.
    midnights = F.when(last_day > first_day, F.sequence(F.date_add(first_day, 1), last_day)).otherwise(F.array().cast("array<date>"))
    change = lambda at, users: F.struct(at.cast("timestamp_ntz").alias("at"), F.lit(users).alias("users"))
    changes = F.concat(F.array(change(F.col("since"), 1), change(F.col("until"), -1)), F.transform(midnights, lambda day: change(day, 0)))
    instants = (active_spells(rows, timeout).select("appKey", F.inline(changes)).groupBy("appKey", "at").agg(F.sum("users").alias("users"))
                .withColumn("day", F.to_date("at")).withColumn("hour", F.hour("at")))

    hour = ["appKey", "day", "hour"]
    running = F.sum("users").over(Window.partitionBy(*hour).orderBy("at"))
    # The least of (-count, instant) is the largest count at its first instant.
    top = lambda count, at: F.min(F.struct((-count).alias("minus"), at.alias("at"))).alias("top")
    hours = instants.withColumn("running", running).groupBy(*hour).agg(F.sum("users").alias("users"), top(F.col("running"), F.col("at")))
    earlier = Window.partitionBy("appKey").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("users").over(earlier), F.lit(0))
    days = hours.select("appKey", "day", (carried - F.col("top.minus")).alias("count"), "top.at").groupBy("appKey", "day").agg(top(F.col("count"), F.col("at")))
    return days.select("appKey", "day", (-F.col("top.minus")).alias("peak"), F.col("top.at").alias("peak_at")).where("peak > 0")
