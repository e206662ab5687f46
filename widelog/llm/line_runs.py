"""Line deduplication with a suffix array over line numbers.

Each distinct line becomes a number and each document a sequence of them.  Prefix doubling
ranks all suffixes by their first 1, 2, 4, ... lines: two ranks side by side are the next
rank.  Suffixes that share their first ``n`` lines form one interval of the suffix array,
named by the ranks of the first and the last 2**k of those lines.  The first member of an
interval is the original; in later ones the shared run is deleted.

Only suffixes whose prefix occurs twice go on to the next doubling, so the work shrinks with
every pass.  It ends at the length of the runs looked for; longer ones are made up of those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelog.llm.common import counted, packed, stored, text_key, unpacked, word_count


def _document(id_col: str, text_col: str) -> Column:
    """What tells documents apart and orders them: the id, NULL last, then the text."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.coalesce(F.col(id_col), F.lit(0)).alias("id"), text_key(F.col(text_col)).alias("key"))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines with a word: their document, place ``at`` among such lines, index ``line`` in the text, key and words."""
    numbered = F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda x, i: F.struct(i.alias("line"), word_count(x).alias("words"), text_key(x).alias("said")))
    rows = docs.select(_document(id_col, text_col).alias("doc"), numbered.alias("lines"))
    return rows.select("doc", F.posexplode(F.filter("lines", lambda x: x["words"] > 0)).alias("at", "x")).select("doc", "at", "x.*").dropDuplicates(["doc", "at"])


def _ranked(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` whose values of ``by`` occur twice or more, with their ``rank`` in the order of those values."""
    repeated = rows.groupBy(*by).agg(F.count("*").alias("n")).filter("n > 1").orderBy(*by)
    ranks = stored(repeated.select(*by, F.monotonically_increasing_id().alias("rank")), "line_ranks")
    return rows.join(ranks, list(by)).drop(*by)


def _suffix_ranks(first: DataFrame, longest: int) -> DataFrame:
    """Ranks by the first 2**``k`` lines, up to ``longest``, of the suffixes that have an equal there."""
    ranks, k = first.select("doc", "at", "rank"), 0
    levels = [ranks.withColumn("k", F.lit(k))]
    while 2 ** (k + 1) <= longest and not ranks.isEmpty():
        second = ranks.select("doc", (F.col("at") - 2**k).alias("at"), F.col("rank").alias("y"))
        pairs = ranks.withColumnRenamed("rank", "x").join(second, ["doc", "at"])
        ranks, k = stored(_ranked(pairs, "x", "y"), "suffix_ranks"), k + 1
        levels.append(ranks.withColumn("k", F.lit(k)))
    return reduce(DataFrame.unionByName, levels)


def _least_runs(first: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of repeated lines with ``min_words`` words that begin or end at each line: ``start`` and ``n``."""
    order = Window.partitionBy("doc").orderBy("at")

    def reach(lines: Column, step: int) -> Column:
        """How many lines from the first on, one after another, hold enough words; NULL if they never do."""
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("n"), F.lit(True).alias("on"))

        def add(s: Column, x: Column) -> Column:
            on = s["on"] & (s["words"] < min_words) & (x["at"] == F.col("at") + step * s["n"])
            return F.struct((s["words"] + F.when(on, x["words"]).otherwise(0)).alias("words"), (s["n"] + F.when(on, 1).otherwise(0)).alias("n"), on.alias("on"))

        return F.aggregate(lines, start, add, lambda s: F.when(s["words"] >= min_words, s["n"]))

    # A line has a word at least, so min_words lines are always enough.
    here = F.struct("at", "words")
    rows = first.withColumn("next", F.collect_list(here).over(order.rowsBetween(0, min_words - 1))).withColumn("last", F.reverse(F.collect_list(here).over(order.rowsBetween(1 - min_words, 0))))
    rows = rows.select("doc", "at", reach(F.col("next"), 1).alias("ahead"), reach(F.col("last"), -1).alias("behind"))
    ahead = rows.select("doc", F.col("at").alias("start"), F.col("ahead").alias("n"))
    behind = rows.select("doc", (F.col("at") - F.col("behind") + 1).alias("start"), F.col("behind").alias("n"))
    return ahead.union(behind).filter("n IS NOT NULL").distinct()


def repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``line`` of every line in a later copy of a run of lines with ``min_words`` words."""
    lines = _lines(docs, id_col, text_col)
    first = stored(_ranked(lines.select("doc", "at", "line", "words", F.col("said.a").alias("a"), F.col("said.b").alias("b")), "a", "b"), "repeated_lines")
    # A line has a word at least, so no run named below is longer than min_words lines.
    ranks = _suffix_ranks(first, min_words)
    runs = _least_runs(first, min_words).withColumn("k", F.floor(F.log2("n")).cast("int"))
    head = ranks.select("doc", F.col("at").alias("start"), "k", F.col("rank").alias("x"))
    tail = ranks.select("doc", F.col("at").alias("end"), "k", F.col("rank").alias("y"))
    size = F.pow(F.lit(2), F.col("k")).cast("int")
    named = runs.join(head, ["doc", "start", "k"]).withColumn("end", F.col("start") + F.col("n") - size).join(tail, ["doc", "end", "k"])
    named = stored(named.select("doc", "start", "n", "x", "y"), "line_runs")
    originals = named.groupBy("n", "x", "y").agg(F.min(F.struct("doc", "start")).alias("first"))
    # Within a document a copy may not overlap the original.
    later = (F.col("doc") != F.col("first.doc")) | (F.col("start") >= F.col("first.start") + F.col("n"))
    copies = named.join(originals, ["n", "x", "y"]).filter(later)
    gone = copies.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at")).distinct()
    return gone.join(first.select("doc", "at", "line"), ["doc", "at"]).select("doc", "line")


def without_repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with later copies of repeated line runs deleted from its text, and ``n_deleted`` lines.

    A run counts from ``min_words`` words on, within and across documents; the copy in the
    document of the smallest id stays.  Lines are compared exactly, and lines without words
    neither count nor part a run.  An exact copy of a whole document is left empty.

    NULL texts stay NULL.  Documents with a NULL id come last.  Rows equal in id and text
    are one document and keep the same lines.  An empty table gives an empty result.
    ``n_deleted`` replaces an input column of that name; all others are kept.
    """
    gone = repeated_lines(docs, min_words, id_col, text_col).groupBy("doc").agg(F.collect_list("line").alias("gone"))
    gone = stored(gone, "deleted_lines")
    touched = counted(stored(gone.select("doc"), "touched_documents"))
    rows = packed(docs, doc=_document(id_col, text_col), text=F.col(text_col))
    whole = rows.join(touched, "doc", "left_anti").withColumn("gone", F.lit(None).cast("array<int>"))
    # Only documents that lose lines are shuffled.
    rows = whole.unionByName(rows.join(touched, "doc", "left_semi").join(gone, "doc"))
    lines = F.split("text", "\n")
    rows = rows.withColumn("lines", F.when(F.col("gone").isNotNull(), lines))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    left = F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    out = unpacked(rows, **{text_col: F.when(F.col("gone").isNull(), F.col("text")).otherwise(left), "n_deleted": F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))})
    return out.select(*(n for n in docs.columns if n != "n_deleted"), "n_deleted")
