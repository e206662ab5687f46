"""Chat formatting from reply trees: each chosen root-to-leaf path becomes one conversation.

Messages name the message they answer, so a discussion is a tree.  Self-joins that double
their reach give every message its ancestor 1, 2, 4, ... steps up, its depth and the sum of
scores above it.  Leaves are ranked by the mean score of their path, and only the paths of
the chosen leaves are written out, again by those jumps.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelog.llm.common import stored

#: A turn is ``<|role|>``, a line break, the text, ``</s>`` and a line break.
TURN_END = "</s>\n"
#: What the template, or a tokenizer of the same family, reads as control: ``<s>``, ``</s>``, ``<|``, ``[INST]``, ``[/INST]``.
CONTROL_TAIL = r"(?=/?s>|\||/?INST\])"


def escaped(text: Column) -> Column:
    """The text with a backslash put into each control string; those that have some get one more."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, "$1\\\\$2")


def unescaped(text: Column) -> Column:
    """Undoes :func:`escaped`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def _climb(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Messages with ``depth`` and the ``total`` score of their path from the root, and the jumps by 1, 2, 4, ... steps.

    A path is no longer than its tree has messages, so each tree leaves the doubling once its
    size is reached, and only the largest trees take many rounds.  Messages whose ancestors
    form a loop have no root and are left out.
    """
    parents = messages.select("conv", F.col("id").alias("parent"), F.lit(True).alias("known"))
    sizes = messages.groupBy("conv").agg(F.count("*").alias("size"))
    up = F.when(F.col("known") & (F.col("parent") != F.col("id")), F.col("parent"))
    at = messages.join(parents, ["conv", "parent"], "left").join(sizes, "conv")
    at = stored(at.select("conv", "size", "id", up.alias("up"), F.lit(1).alias("depth"), F.col("score").alias("total")), "replies")
    rooted: list[DataFrame] = []
    jumps: list[DataFrame] = []
    while True:
        rooted.append(at.filter("up IS NULL").select("conv", "size", "id", "depth", "total"))
        at = at.filter(F.col("size") > 2 ** len(jumps))
        if at.filter("up IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, rooted).drop("size"), jumps
        rooted[-1] = rooted[-1].filter(F.col("size") <= 2 ** len(jumps))
        jumps.append(at.filter("up IS NOT NULL").select("conv", "id", "up"))
        above = at.select("conv", F.col("id").alias("up"), F.col("up").alias("higher"), F.col("depth").alias("more"), F.col("total").alias("rest"))
        at = at.join(above, ["conv", "up"], "left").select("conv", "size", "id", F.col("higher").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), (F.col("total") + F.coalesce("rest", F.lit(0.0))).alias("total"))
        at = stored(at, "replies")


def best_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``conv``, ``leaf``, ``branch`` (1: best), ``step`` (1: root) and ``id`` of the messages on the chosen paths.

    ``messages`` has ``conv``, ``id``, ``parent`` and ``score``.  Of each tree's paths the
    ``branches`` with the highest mean score are chosen, all if None.
    """
    rooted, jumps = _climb(messages)
    answered = messages.filter(F.col("parent") != F.col("id")).select("conv", F.col("parent").alias("id")).distinct()
    order = Window.partitionBy("conv").orderBy(F.desc(F.col("total") / F.col("depth")), "id")
    leaves = rooted.join(answered, ["conv", "id"], "left_anti").withColumn("branch", F.row_number().over(order))
    leaves = leaves if branches is None else leaves.filter(F.col("branch") <= branches)
    paths = leaves.select("conv", F.col("id").alias("leaf"), "branch", F.col("depth").alias("step"), "id")
    for k in reversed(range(len(jumps))):
        higher = paths.join(jumps[k], ["conv", "id"]).select("conv", "leaf", "branch", (F.col("step") - 2**k).alias("step"), F.col("up").alias("id"))
        paths = stored(paths.union(higher), "paths")
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None, learn_from: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per chosen path: ``conv``, ``leaf``, ``branch``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``conv``, ``id`` (not NULL), ``parent``, ``role``, ``text`` and ``score``.
    ``formatted`` is the whole conversation; ``loss_spans`` are the start and end, in
    characters, of the texts of ``learn_from`` roles in it, the only ones a model should
    learn to write.  Control strings inside texts are escaped, see :func:`read_turns`.

    A message whose parent is NULL, itself or missing is a root.  NULL texts and roles count
    as empty and NULL scores as 0.  Of messages with one ``id`` in a tree, the first by role
    and text counts.  NULL ``conv`` form one tree.  No messages give no rows.
    """
    tree = F.struct(F.col("conv").isNull().alias("no"), F.coalesce(F.col("conv"), F.lit(0)).alias("id"))
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    own = messages.filter("id IS NOT NULL").select(tree.alias("conv"), "id", said.alias("said")).groupBy("conv", "id").agg(F.min("said").alias("said")).select("conv", "id", "said.*")
    links = stored(own.select("conv", "id", "parent", "score"), "messages")
    turns = best_paths(links, branches).join(own.select("conv", "id", "role", "text"), ["conv", "id"])

    path = Window.partitionBy("conv", "leaf").orderBy("step")
    head = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n"))
    turns = turns.withColumn("head", head).withColumn("body", escaped(F.col("text"))).withColumn("size", F.length("head") + F.length("body") + len(TURN_END))
    turns = turns.withColumn("start", F.sum("size").over(path) - F.col("size") + F.length("head"))
    turn = F.struct("step", "role", "start", (F.col("start") + F.length("body")).alias("end"), F.concat("head", "body", F.lit(TURN_END)).alias("piece"))
    rows = turns.groupBy("conv", "leaf", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["role"].isin(*learn_from)), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return rows.select(F.when(~F.col("conv.no"), F.col("conv.id")).alias("conv"), "leaf", "branch", F.array_join("turns.piece", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    pieces = F.array_remove(F.split(formatted, TURN_END), "")
    role = lambda p: F.url_decode(F.regexp_extract(p, r"^<\|([^|]*)\|>\n", 1))
    return F.transform(pieces, lambda p: F.struct(role(p).alias("role"), unescaped(F.regexp_replace(p, r"^<\|[^|]*\|>\n", "")).alias("text")))


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Messages for :func:`format_conversations` from plain turns, each answering the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns of one number follow
    each other by role and text, turns without a number come last; none is dropped.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    rows = turns.select(F.col("conv_id").alias("conv"), F.row_number().over(order).alias("id"), "role", "text")
    return rows.withColumn("parent", F.col("id") - 1).withColumn("score", F.lit(0.0))
