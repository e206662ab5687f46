"""Conversation structure repair: the cheapest edits that make speakers alternate.

Rows are grouped by conversation and sorted by turn, then read as one stream.  For each row a
small table holds the least cost of every state in which the conversation so far can stand.
One byte a row and state says where that cost came from; at the end of a conversation these
bytes are followed back to name the edits.  A conversation longer than a block of rows keeps
its rows and bytes in unnamed files of its task, which vanish with it, so memory stays bounded
whatever the length, and a lost task is simply run again.

Edits are ``K`` (keep), ``R`` (change the role), ``D`` (delete) and ``I`` (insert an empty turn).
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelog.llm.common import counted, stored, text_key

WHITE = "\x20\t\n\x0b\x0c\r"
#: What each edit costs, and what a truncated turn costs that is not deleted.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
CUT = 1
#: Where a conversation can stand: empty, after the system's turn, after a user's, after an
#: assistant's.  It may end in the first and the last of them.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Any state can go on like any other at a lower extra cost than this, so dearer ones are dropped.
HOPELESS = 12
#: Rows of a conversation that are held in memory.
BLOCK = 10_000

SCHEMA = "conv string, at long, turn string, role string, text string, said string, fault string, edit string"


def _talks(state: int) -> int:
    """The state after one inserted turn."""
    return NEXT["a" if state == USER else "u", state]


@cache
def _moves(initial: str, fault: str | None) -> list[tuple[int, int, str, int]]:
    """Every way to take up a row: state before, state after, edits, cost.

    A turn is inserted at most once before a row, as two of them can be left out or put last.
    """
    gone = fault in ("blank", "duplicate")
    found = []
    for state in STATES:
        found.append((state, state, "D", COSTS["D"]))
        for put in () if gone else ("", "I"):
            now = _talks(state) if put else state
            cost = COSTS["I"] * len(put) + CUT * (fault == "truncated")
            if (initial, now) in NEXT:
                found.append((state, NEXT[initial, now], put + "K", cost + COSTS["K"]))
            found.append((state, _talks(now), put + "R", cost + COSTS["R"]))
    return found


#: Edits as stored in a byte beside the state before.
EDITS = ["D", "K", "R", "IK", "IR"]
START = ((0, None, None, None), (0, 0, 0, 0))


@cache
def _step(table: tuple, initial: str, fault: str | None) -> tuple[tuple, bytes, int]:
    """The table after a row, a byte for each state, and by how much the least cost rose.

    A table has each state's cost above the least, and its rank among the edits so far in the
    order of their text.  Tables are few, so that nearly every row finds its step made already.
    """
    costs, ranks = table
    best: dict[int, tuple] = {}
    for before, after, edits, cost in _moves(initial, fault):
        if costs[before] is not None:
            way = (costs[before] + cost, ranks[before], edits, before)
            best[after] = min(way, best.get(after, way))
    least = min(way[0] for way in best.values())
    best = {state: way for state, way in best.items() if way[0] - least < HOPELESS}
    order = {state: i for i, state in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
    came = bytes(EDITS.index(best[s][2]) * 4 + best[s][3] if s in best else 0 for s in STATES)
    return (tuple(best[s][0] - least if s in best else None for s in STATES), tuple(order.get(s, 0) for s in STATES)), came, least


class _Conversation:
    """The rows of one conversation read so far, and how each of its states came about."""

    def __init__(self, conv: str | None):
        self.conv, self.table, self.last = conv, START, None
        self.rows: list[tuple] = []
        self.came = bytearray()
        self.blocks = 0
        self.files = None

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        # Copies within one turn stand next to each other.
        if fault in (None, "truncated") and (turn, role, text) == self.last:
            fault = "duplicate"
        self.last = (turn, role, text)
        self.table, came, _ = _step(self.table, role[:1], fault)
        self.rows.append((turn, role, text, fault))
        self.came += came
        if len(self.rows) == BLOCK:
            self.files = self.files or (tempfile.TemporaryFile(), tempfile.TemporaryFile())
            pickle.dump(self.rows, self.files[0])
            self.files[1].write(self.came)
            self.rows, self.came, self.blocks = [], bytearray(), self.blocks + 1

    def _follow(self, came: bytes, state: int) -> tuple[bytes, int]:
        """The edits of a block that ends in ``state``, as their numbers, and the state it began in."""
        edits = bytearray(len(came) // 4)
        for i in reversed(range(len(edits))):
            edits[i], state = divmod(came[4 * i + state], 4)
        return bytes(edits), state

    def edited(self) -> Iterator[tuple]:
        """All rows with their edits, inserted turns among them."""
        costs, ranks = self.table
        ends = {EMPTY: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
        state = min((s for s in STATES if costs[s] is not None), key=lambda s: (costs[s] + COSTS["I"] * len(ends[s]), ranks[s]))
        end = ends[state]
        last, state = self._follow(self.came, state)
        # Edits take the place of the bytes that led to them.
        for block in reversed(range(self.blocks)):
            self.files[1].seek(4 * BLOCK * block)
            edits, state = self._follow(self.files[1].read(4 * BLOCK), state)
            self.files[1].seek(4 * BLOCK * block)
            self.files[1].write(edits)
        if self.files:
            self.files[0].seek(0)
        state, at = EMPTY, 0
        for block in range(self.blocks + 1):
            if block < self.blocks:
                self.files[1].seek(4 * BLOCK * block)
                edits, rows = self.files[1].read(BLOCK), pickle.load(self.files[0])
            else:
                edits, rows = last, self.rows
            for number, (turn, role, text, fault) in zip(edits, rows):
                for edit in EDITS[number]:
                    if edit == "I":
                        state = _talks(state)
                        yield self.conv, at, None, ROLES[state], "", None, None, edit
                    else:
                        now = role
                        if edit != "D":
                            state = NEXT[role[:1], state] if edit == "K" else _talks(state)
                            now = role if edit == "K" else ROLES[state]
                        yield self.conv, at, turn, now, text, role, fault, edit
                    at += 1
        for edit in end:
            state = _talks(state)
            yield self.conv, at, None, ROLES[state], "", None, None, edit
            at += 1
        for file in self.files or ():
            file.close()


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        talk = None
        for batch in batches:
            for conv, *row in zip(*(batch[c] for c in ("conv", "turn", "role", "text", "fault"))):
                if talk is None or conv != talk.conv:
                    if talk:
                        yield from talk.edited()
                    talk = _Conversation(conv)
                talk.add(*row)
        if talk:
            yield from talk.edited()

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    held = []
    for row in rows():
        held.append(row)
        if len(held) == BLOCK:
            yield pd.DataFrame(held, columns=names)
            held = []
    if held:
        yield pd.DataFrame(held, columns=names)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with its ``fault`` and ``edit``, and the turns inserted: what is not deleted alternates.

    Roles count by their first letter.  What is left of a conversation is nothing, or user and
    assistant in turns, ending with the assistant, after at most one system turn.  The edits
    are the cheapest, and of equally cheap ones those whose letters come first.

    ``fault`` is ``blank`` (only white space), ``duplicate`` (role and text seen earlier in the
    conversation), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or NULL.  The first two are
    always deleted.  ``said`` is the role before and ``role`` the role after the edit; ``at``
    counts a conversation's rows.  Rows come by conversation and in order within each partition.

    NULL texts and roles count as empty.  NULL turns come first; rows of the same turn are
    ordered by role and text.  A NULL id is a conversation like others.  An empty table gives
    an empty one.  Columns other than the four are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    end = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        text.alias("text"), fault.alias("fault"), F.struct(F.col(turn_col)).alias("when"), text_key(text).alias("key"),
    )
    # Only texts that recur are looked up, so that no conversation's texts are held to compare them.
    said = F.coalesce(F.col("fault") != "blank", F.lit(True))
    first = rows.filter(said).groupBy("conv", "role", "key").agg(F.min("when").alias("first"), F.max("when").alias("last"))
    first = counted(stored(first.filter(F.col("first") < F.col("last")).drop("last"), "recurring_turns").withColumnsRenamed({"conv": "c", "role": "r", "key": "k"}))
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("key") == F.col("k")) & said
    rows = rows.join(first, same, "left").withColumn("fault", F.when(F.col("when") > F.col("first"), "duplicate").otherwise(F.col("fault")))
    text_of = lambda name: F.col(name).cast("string").alias(name)
    sorted_rows = rows.select("conv", "turn", "role", "text", "fault").repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    fixed = sorted_rows.select(text_of("conv"), text_of("turn"), "role", "text", "fault").mapInPandas(_repair, SCHEMA)
    types = {name: turns.schema[name].dataType for name in (conv_col, turn_col)}
    return fixed.select(F.col("conv").cast(types[conv_col]).alias("conv_id"), "at", F.col("turn").cast(types[turn_col]).alias("turn"), "role", "text", "said", "fault", "edit")
