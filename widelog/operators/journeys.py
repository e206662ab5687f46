"""How users move through an app: by which channels they come, and how far they get."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelog.functions.times import parse_event_time
from widelog.operators.decode import decode_log


def channel_overlap(rows: DataFrame) -> DataFrame:
    """Per app and pair of channels, the users who came through both, and those who came through each.

    NULL is no channel and no user.  Users with the same channels are counted together first, so
    that pairs are made once for each set of channels, not for each user.
    """
    users = decode_log(rows).where(F.col("userId").isNotNull()).groupBy("appKey", "userId").agg(F.array_sort(F.collect_set("ccode")).alias("channels"))
    sets = users.groupBy("appKey", "channels").agg(F.count("*").alias("n"))
    first = sets.select("appKey", "channels", "n", F.posexplode("channels").alias("i", "ccode_a"))
    # A channel with itself gives its number of users.
    pairs = first.select("appKey", "ccode_a", "n", F.explode(F.slice("channels", F.col("i") + 1, F.size("channels"))).alias("ccode_b"))
    pairs = pairs.groupBy("appKey", "ccode_a", "ccode_b").agg(F.sum("n").alias("users"))
    alone = pairs.where("ccode_a = ccode_b")
    out = pairs.where("ccode_a <> ccode_b")
    for side in ("a", "b"):
        each = alone.select(F.col("appKey").alias("app"), F.col("ccode_a").alias("channel"), F.col("users").alias(f"users_{side}"))
        out = out.join(each, F.col("appKey").eqNullSafe(F.col("app")) & (F.col(f"ccode_{side}") == F.col("channel"))).drop("app", "channel")
    return out


def event_funnel(rows: DataFrame, steps: Sequence[str] = ("register", "login_in", "pay")) -> DataFrame:
    """Per app and step, the users who had events of all types up to the step's, each later than the one before.

    Each user's earliest way through counts: of every step the first event after the step
    before, so a user is one row a step, however active.  Rows without a user or a readable
    event time are left out; an app without such rows is not listed.
    """
    events = decode_log(rows).select("appKey", "userId", "type", parse_event_time("time").alias("at")).where("userId IS NOT NULL AND at IS NOT NULL")
    apps = events.select("appKey").distinct()
    # Steps that nobody reached count 0.
    counts = apps.select("appKey", F.explode(F.sequence(F.lit(1), F.lit(len(steps)))).alias("step"), F.lit(0).cast("long").alias("users"))
    reached = None
    for step, kind in enumerate(steps, 1):
        now = events.where(F.col("type") == kind).select("appKey", "userId", "at")
        if reached is not None:
            before = reached.select(F.col("appKey").alias("app"), F.col("userId").alias("user"), F.col("at").alias("since"))
            now = now.join(before, F.col("appKey").eqNullSafe(F.col("app")) & (F.col("userId") == F.col("user")) & (F.col("at") > F.col("since")))
        reached = now.groupBy("appKey", "userId").agg(F.min("at").alias("at"))
        counts = counts.unionByName(reached.groupBy("appKey").agg(F.count("*").alias("users")).withColumn("step", F.lit(step)))
    total = counts.groupBy("appKey", "step").agg(F.max("users").alias("users"))
    return total.select("appKey", "step", F.element_at(F.array(*map(F.lit, steps)), F.col("step")).alias("type"), "users")
