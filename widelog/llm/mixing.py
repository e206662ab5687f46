"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document's expected number of copies is its
source's target over its source's size, times the document's preference if one is given.
The whole part is certain; the fractional part is an inclusion probability ``p``.  Documents
are ranked by ``(u / (1 - u)) / (p / (1 - p))`` with ``u`` uniform, and the lowest ranks are
taken until the source's target is met, so the sample has a fixed size in words however the
probabilities differ.

``u`` is a hash of the seed, the document's id and its text: reruns agree whatever the
partitioning, and no state is kept.  The cut of each source is found by summing words per
rank cell, twice, and ordering rows only within the one cell that holds the cut; no task
sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelog.llm.common import packed, stored, unpacked, word_count

#: Rank cells per pass; two passes leave one row in 16 million of a source to be ordered.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in code-point order (NULL last) take ``weights`` in turn, repeating.  The total
    size is shared by weight; no target exceeds ``max_repeats`` times its source's size, and
    the excess is shared anew among the others by weight.  So targets are ``level * weight``
    for one common level, or the cap where that is lower: caps are met in order of
    ``cap / weight``, which gives the level by running sums; it is the highest that fits.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = (F.row_number().over(order) - 1) % len(weights)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    upto = by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    capped = F.sum("cap").over(upto) - F.col("cap")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place + 1))
        .withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("level", level)
        .withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
        .withColumn("level", F.max(F.when(F.col("fits"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .drop("weight", "cap", "level", "fits")
    )


def _draws(docs: DataFrame, id_col: str, text_col: str, source_col: str, preference: str | None, seed: int) -> DataFrame:
    """Whole rows with source, size in words, preference and the uniform draw."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11)
    liked = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(1.0)), F.lit(0.0)) if preference else F.lit(1.0)
    return packed(docs, source=F.col(source_col), size=word_count(F.col(text_col)), liking=liked, u=(bits + 0.5) / float(2**53))


def _ranked(draws: DataFrame, shares: DataFrame, max_repeats: int) -> DataFrame:
    """Adds the certain copies and ``rank``, the Pareto rank squashed into 0 to 1 (NULL: not in the draw)."""
    expected = F.least(F.lit(float(max_repeats)), F.coalesce(F.col("liking") * F.col("rate"), F.lit(0.0)))
    p = F.col("expected") - F.col("certain")
    odds = (F.col("u") / (1 - F.col("u"))) * ((1 - p) / p)
    return (
        draws.join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("expected", expected)
        .withColumn("certain", F.floor("expected"))
        .withColumn("rank", F.when(p > 0, odds / (1 + odds)))
    )


def _cell(rank: Column, depth: int) -> Column:
    """The rank's cell: of all cells at depth 1, within that cell at depth 2."""
    inner = rank * CELLS if depth == 1 else (rank * CELLS - F.floor(rank * CELLS)) * CELLS
    return F.floor(inner)


def _boundary(ranked: DataFrame, depth: int) -> DataFrame:
    """Per source, the cell in which the running sum of words reaches ``need``, and what is needed there."""
    running = Window.partitionBy("source").orderBy("cell")
    first = Window.partitionBy("source").orderBy(F.col("cell"))
    return (
        ranked.groupBy("source", _cell(F.col("rank"), depth).alias("cell"))
        .agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        .withColumn("upto", F.sum("words").over(running))
        .filter(F.col("upto") >= F.col("need"))
        .withColumn("n", F.row_number().over(first))
        .filter("n = 1")
        .select(F.col("source").alias("of"), F.col("cell").alias("at"), (F.col("need") - F.col("upto") + F.col("words")).alias("left"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    preference: str | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` (0 to ``max_repeats``) says how often the mix takes the document.  The words
    taken of a source miss its target by half a document at most, unless preferences leave
    too few documents below ``max_repeats``.

    NULL texts and texts without words have size 0 and never change a sum.  NULL sources
    form one source, last in order.  Rows that repeat exactly share one draw, so all or none
    of them win the extra copy unless the cut falls between them, where they stay together.
    An empty table gives an empty result.  Added columns replace input columns of the same
    name; all other columns are kept.
    """
    draws = _draws(docs, id_col, text_col, source_col, preference, seed)
    small = stored(draws.select("source", "size", "liking", "u"), "mix_draws")
    totals = small.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked"))
    shares = source_targets(totals, weights, max_repeats).withColumn("rate", F.col("target") / F.nullif(F.col("liked"), F.lit(0.0)))
    shares = stored(shares.drop("liked"), "mix_targets")

    ranked = _ranked(small, shares, max_repeats)
    certain = ranked.groupBy("source").agg(F.sum(F.col("size") * F.col("certain")).alias("sure"))
    need = shares.join(certain.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select("of", (F.col("target") - F.col("sure")).alias("need"))
    need = stored(need, "mix_needs")
    cells = ranked.filter("rank IS NOT NULL").join(need, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    for depth in (1, 2):
        cut = stored(_boundary(cells, depth), "mix_cells")
        inside = F.col("source").eqNullSafe(F.col("of")) & (_cell(F.col("rank"), depth) == F.col("at"))
        cells = cells.join(cut, inside).withColumn("need", F.col("left")).drop("of", "at", "left")

    # Rows of equal rank stand or fall together; the nearer side of the cut is taken.
    running = Window.partitionBy("source").orderBy("rank")
    last = (
        cells.groupBy("source", "rank").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        .withColumn("upto", F.sum("words").over(running))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("upto") - F.col("words") / 2 <= F.col("need"), F.col("rank"))).alias("taken_to"),
            F.min("rank").alias("cell_start"),
        )
        .select(F.col("source").alias("of"), "taken_to", "cell_start")
    )
    cuts = stored(shares.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix_cuts")

    # No cut: every document in the draw is needed.  No row of the cut's cell taken: all before it.
    wins = F.when(F.col("cell_start").isNull(), F.lit(True)).when(F.col("taken_to").isNull(), F.col("rank") < F.col("cell_start")).otherwise(F.col("rank") <= F.col("taken_to"))
    chosen = _ranked(draws, cuts, max_repeats)
    copies = F.col("certain") + F.when(F.col("rank").isNotNull() & wins, 1).otherwise(0)
    return unpacked(chosen, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), copies=copies.cast("int"))
