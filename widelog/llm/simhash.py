"""SimHash near-duplicates by a binary trie self-join.

A fingerprint has a bit for each bit position that is set in over half of the hashes of a
text's word shingles.  Fingerprints that differ in few bits are linked, and linked
documents form components.

Links are found by descending a binary trie of fingerprints with itself: pairs of nodes are
followed together, differing bits add up, and a pair is dropped once it has more than
allowed.  To spread the work, the trie is cut by blocks: of ``distance`` + 1 blocks of bits
at least one is equal in any linked pair, so each fingerprint goes to one subtrie per block,
with that block as the path to its root.  Subtries above a size bound are joined in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelog.llm.common import counted, packed, stored, text_key, unpacked
from widelog.llm.components import components

BITS = 64
#: Fingerprints that one subtrie join holds; larger subtries are joined part by part.
SUBTRIE = 20_000
#: Node pairs followed at once, and shingle hashes counted at once; both bound memory.
FRONTIER, HASHES = 500_000, 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text; 0 for one without words.

    Words are parted by ASCII white space and A-Z are lower-cased; hashes are XXH64 with seed 42.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, HASHES):
        part = tokens[start : start + HASHES + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(tokens) >= shingle else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The SimHash of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return column(text)


def _blocks(distance: int) -> list[tuple[int, int]]:
    """Start and width of ``distance`` + 1 blocks of bits, from the highest."""
    edges = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


class Forest:
    """Which of ``n`` things are linked, each pointing to the smallest known one."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def trie_links(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int, distance: int) -> np.ndarray:
    """For each key the index of one that it is linked to, directly or through others.

    ``keys`` are sorted within each subtrie ``starts[i]:ends[i]``, whose keys share their
    first ``depth`` bits.  A trie node is a range of keys with a common prefix.
    """
    forest = Forest(len(keys))
    ones: dict[int, np.ndarray] = {}

    def split(low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        """Where the child with a one begins."""
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((keys >> np.uint64(BITS - 1 - bit)) & np.uint64(1), dtype=np.int64)])
        return high - (ones[bit][high] - ones[bit][low])

    todo = [(depth, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while todo:
        bit, a0, a1, b0, b1, spent = todo.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= distance
            forest.link(a[near], b[near])
            a0, a1, b0, b1, spent = (x[~single] for x in (a0, a1, b0, b1, spent))
        if not len(a0) or bit == BITS:
            continue
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            todo += [(bit, *(x[s] for x in (a0, a1, b0, b1, spent))) for s in (slice(half), slice(half, None))]
            continue
        am, bm, same = split(a0, a1, bit), split(b0, b1, bit), a0 == b0
        children = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1), (am, a1, b0, bm, np.where(same, np.int8(distance + 1), spent + 1))]
        grown = [np.concatenate(x) for x in zip(*children)]
        low, high, low2, high2, cost = grown
        alive = (high > low) & (high2 > low2) & (cost <= distance) & ~((low == low2) & (high - low == 1))
        todo.append((bit + 1, *(x[alive] for x in grown)))
    return forest.root


def _subtrie_links(distance: int):
    blocks = _blocks(distance)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within the subtries of one partition, at most one per fingerprint and subtrie."""
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        for block, own in rows.groupby("block"):
            start, width = blocks[block]
            turn = lambda k, by: (k << np.uint64(by)) | (k >> np.uint64(BITS - by)) if by else k
            keys = turn(own["fp"].to_numpy().view(np.uint64), start)
            part = own["part"].to_numpy()
            order = np.lexsort((keys, part, keys >> np.uint64(BITS - width)))
            keys, part = keys[order], part[order]
            head = keys >> np.uint64(BITS - width)
            edges = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (part[1:] != part[:-1]), [True]]))
            # Small subtries are joined some thousands at a time.
            cuts = np.searchsorted(edges, np.arange(0, len(keys), SUBTRIE), "right") - 1
            for i, j in zip(np.unique(cuts), [*np.unique(cuts)[1:], len(edges) - 1]):
                low, high = edges[i], edges[j]
                own_keys = keys[low:high]
                root = trie_links(own_keys, edges[i:j] - low, edges[i + 1 : j + 1] - low, width, distance)
                linked = np.flatnonzero(root != np.arange(len(root)))
                back = lambda k: turn(k, (BITS - start) % BITS).view(np.int64)
                yield pd.DataFrame({"a": back(own_keys[linked]), "b": back(own_keys[root[linked]])})

    return join


def linked_fingerprints(distinct: DataFrame, distance: int, subtrie: int = SUBTRIE) -> DataFrame:
    """``a`` and ``b``: links that connect all values of ``fp`` within ``distance`` bits of each other."""
    blocks = _blocks(distance)
    head = lambda start, width: F.shiftrightunsigned(F.shiftleft("fp", start), BITS - width)
    spread = distinct.select("fp", F.inline(F.array(*(F.struct(F.lit(i).alias("block"), head(*b).alias("head")) for i, b in enumerate(blocks)))))
    large = spread.groupBy("block", "head").count().filter(F.col("count") > subtrie)
    large = large.select("block", "head", F.ceil(2 * F.col("count") / subtrie).cast("int").alias("parts"))
    # A large subtrie is dealt into parts, and each two parts are joined together.
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    other = F.sequence(F.lit(0), F.col("parts") - 1)
    pair = lambda o: F.least(o, F.col("own")) * F.col("parts") + F.greatest(o, F.col("own"))
    parts = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(F.filter(other, lambda o: o != F.col("own")), pair))
    dealt = spread.join(large, ["block", "head"], "left").withColumn("own", own).select("fp", "block", "head", F.explode(parts).alias("part"))
    return dealt.repartition("block", "head", "part").select("fp", "block", "part").mapInPandas(_subtrie_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the row's own
    included.  Texts of fewer than ``shingle`` words have one shingle, the whole text; NULL
    texts and those without words have fingerprint 0 and are linked like any other.  NULL
    ids are passed over unless a component has no other.  An empty table gives an empty
    result; other columns play no part.
    """
    known = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fp")), "fingerprints")
    found = known.join(_components_of(known, distance), "fp")
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component: that of the smallest id, NULL last.

    Rows of equal id are told apart by their texts; of rows equal in both one stays.
    """
    mark = lambda: F.struct(F.col(id_col).isNull().alias("no_id"), F.coalesce(F.col(id_col), F.lit(0)).alias("id"), text_key(F.col(text_col)).alias("key"))
    known = stored(docs.select(F.col(id_col).alias("id"), mark().alias("mark"), fingerprints(F.col(text_col), shingle).alias("fp")), "fingerprints")
    found = known.join(_components_of(known, distance), "fp")
    first = found.groupBy("component").agg(F.min("mark").alias("mark"))
    others = stored(known.select("mark").distinct().join(first, "mark", "left_anti"), "dropped_documents")
    rows = packed(docs, mark=mark()).join(counted(others), "mark", "left_anti")
    repeated = stored(known.groupBy("mark").count().filter("count > 1").select("mark"), "repeated_documents")
    if not repeated.isEmpty():
        again = counted(repeated)
        rows = rows.join(again, "mark", "left_anti").unionByName(rows.join(again, "mark", "left_semi").dropDuplicates(["mark"]))
    return unpacked(rows)


def _components_of(known: DataFrame, distance: int) -> DataFrame:
    """``fp``, ``component`` and its smallest id, ``component_id``, for every fingerprint."""
    distinct = stored(known.groupBy("fp").agg(F.min("id").alias("id")), "distinct_fingerprints")
    member = components(linked_fingerprints(distinct.select("fp"), distance))
    labelled = distinct.join(member, F.col("fp") == F.col("node"), "left").select("fp", "id", F.coalesce("component", "fp").alias("component"))
    least = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled.join(least, "component").select("fp", "component", "component_id")
