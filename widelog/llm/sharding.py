"""Sharding by histogram sort: shards of near-equal bytes from one exchange.

Documents are ordered by a 126-bit key, the hash of the text and then that of the id, so
copies of a text lie side by side and share a shard unless a splitter has to cut a group of
them.  Splitters are found by counting: exact bytes are summed below candidate boundaries,
and the cell in which a splitter's target falls is probed again more finely until the
nearest boundary is within tolerance.  Only then are the documents exchanged, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelog.llm.common import packed, stored, unpacked

#: A key is two numbers of 63 bits; each pass of probes reads 9 more bits of them.
KEY_BITS, STEP_BITS = 63, 9
STEPS = 2 * KEY_BITS // STEP_BITS
TOP = 2**KEY_BITS - 1


@dataclass
class Splitter:
    """A boundary in the making: bytes wanted below it, the cell that holds it, bytes below the cell."""

    target: float
    cell: tuple[int, int] = (0, 0)
    below: int = 0
    key: tuple[int, int] | None = None


def text_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text; 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _cell(step: int) -> tuple[Column, Column]:
    """The key's cell after ``step`` passes, as its first and second number with the unread bits cut off."""
    read = step * STEP_BITS
    first, second = min(read, KEY_BITS), max(0, read - KEY_BITS)
    return F.shiftright(F.col("k1"), KEY_BITS - first), F.shiftright(F.col("k2"), KEY_BITS - second)


def _edge(cell: tuple[int, int], step: int, after: bool) -> tuple[int, int]:
    """The smallest key in ``cell``, or the smallest beyond it."""
    read = step * STEP_BITS
    first, second = min(read, KEY_BITS), max(0, read - KEY_BITS)
    whole = (cell[0] << (KEY_BITS - first) << KEY_BITS) + (cell[1] << (KEY_BITS - second))
    if after:
        whole += 1 << (2 * KEY_BITS - read)
    return min(whole >> KEY_BITS, TOP), (whole & TOP) if whole >> KEY_BITS <= TOP else TOP


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The keys at which shards 1, 2, ... begin; ``keys`` has ``k1``, ``k2`` and ``size``.

    The driver holds one entry per splitter.  Each pass reads the small key table once.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters = [Splitter(total * i / shards) for i in range(1, shards)]
    slack = tolerance * total / shards
    for step in range(1, STEPS + 1):
        active = [s for s in splitters if s.key is None]
        if not active:
            break
        p1, p2 = _cell(step - 1)
        c1, c2 = _cell(step)
        cells = {s.cell for s in active}
        inside = p1.isin([c[0] for c in cells]) & p2.isin([c[1] for c in cells])
        order = Window.partitionBy("p1", "p2").orderBy("c1", "c2")
        counts = (
            keys.filter(inside)
            .groupBy(p1.alias("p1"), p2.alias("p2"), c1.alias("c1"), c2.alias("c2"))
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
            .withColumn("upto", F.sum("bytes").over(order))
        )
        # Of each cell only the probe that reaches a splitter's target comes back.
        wanted = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(s.cell[0]).alias("w1"), F.lit(s.cell[1]).alias("w2"), F.lit(s.target - s.below).alias("rest")) for i, s in enumerate(active)))
        reached = (
            counts.select("*", F.explode(F.filter(wanted, lambda w: (w["w1"] == F.col("p1")) & (w["w2"] == F.col("p2")) & (w["rest"] <= F.col("upto")) & (w["rest"] > F.col("upto") - F.col("bytes")))).alias("w"))
            .select("w.i", "c1", "c2", "bytes", "rows", "upto")
        )
        for row in reached.collect():
            s = active[row.i]
            before, after = s.below + row.upto - row.bytes, s.below + row.upto
            s.cell, s.below = (row.c1, row.c2), before
            if min(s.target - before, after - s.target) <= slack or row.rows == 1 or step == STEPS:
                s.key = _edge(s.cell, step, after - s.target < s.target - before)
        if step == 1:
            for s in active:
                s.key = s.key or ((0, 0) if s.target <= 0 else None)
    return sorted(s.key or (0, 0) for s in splitters)


def _locate(key: Column, splitters: list[tuple[int, int]], low: int, high: int) -> Column:
    """How many splitters are at or below ``key``, by binary search."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    first, second = splitters[mid]
    before = (key["k1"] < first) | ((key["k1"] == first) & (key["k2"] < second))
    return F.when(before, _locate(key, splitters, low, mid)).otherwise(_locate(key, splitters, mid + 1, high))


def shard_documents(
    docs: DataFrame, shards: int, tolerance: float = 0.005, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``overhead`` per record.  Shards differ from an
    equal share of all bytes by ``tolerance`` of a shard at either end, or by the document
    that lies on the boundary if that is larger.  ``slot`` numbers a shard's documents
    from 0 without gaps.

    NULL texts count as empty.  Rows that repeat exactly have one key and stay together.
    An empty table gives an empty result.  Added columns replace input columns of the same
    name; all other columns are kept.
    """
    half = lambda *c: F.shiftrightunsigned(F.xxhash64(*c), 1)
    keyed = packed(docs, size=text_bytes(F.col(text_col)) + overhead, k1=half(F.coalesce(F.col(text_col), F.lit(""))), k2=half(F.col(id_col)))
    splitters = find_splitters(stored(keyed.select("k1", "k2", "size"), "shard_keys"), shards, tolerance)
    placed = keyed.withColumn("shard", _locate({"k1": F.col("k1"), "k2": F.col("k2")}, splitters, 0, len(splitters)))
    order = Window.partitionBy("shard").orderBy("k1", "k2")
    return unpacked(placed.withColumn("slot", (F.row_number().over(order) - 1).cast("long")), size=F.col("size"), shard=F.col("shard"), slot=F.col("slot"))
