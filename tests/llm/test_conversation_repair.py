"""Repairs against all possible edits of short conversations; every turn here is made up."""

import itertools
import random
import re

import pandas as pd
import pytest

from widelog.llm import conversation_repair
from widelog.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def repaired(spark, rows):
    """Per conversation, its rows as (edit, role, text, fault)."""
    found = {}
    for r in sorted(repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.at):
        found.setdefault(r.conv_id, []).append((r.edit, r.role, r.text, r.fault))
    return found


def faults(rows):
    seen, out = set(), []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """The least (cost, edits) over all ways to edit ``rows``, by trying each."""
    best = None
    for edits in itertools.product("DKR", repeat=len(rows)):
        for puts in itertools.product(("", "I", "II"), repeat=len(rows) + 1):
            text = "".join(p + e for p, e in zip(puts, edits)) + puts[-1]
            price = sum({"D": 3, "K": 0, "R": 2, "I": 2}[e] for e in text) + sum(f == "truncated" and e != "D" for f, e in zip(faults(rows), edits))
            if best and (price, text) >= best or any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults(rows), edits)):
                continue
            left = [r[2][:1] if e == "K" else "." for e, r in zip(text.replace("I", ""), rows)]
            roles = "".join("." if e == "I" else left.pop(0) if e != "D" else left.pop(0) and "" for e in text)
            # A dot is a turn whose role is free, user or assistant.
            if any(re.fullmatch("(s?(ua)+)?", roles.replace(".", "{}").format(*c)) for c in itertools.product("ua", repeat=roles.count("."))):
                best = (price, text)
    return best


@pytest.mark.parametrize("block", [10_000, 2])
def test_against_all_edits(spark, monkeypatch, block):
    draw = random.Random(3)
    talks = {
        conv: [(conv, turn, draw.choice(["user", "assistant", "system", "tool"][: draw.choice([2, 3, 4])]), draw.choice(["Yes.", "No.", " ", "So", f"{turn}!"]))
               for turn in range(draw.randint(1, 4))]
        for conv in range(60)
    }
    rows = [(*r, None) for talk in talks.values() for r in talk]
    if block == 2:
        # Blocks of two rows, so that most conversations are followed back through files.
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        names = ["conv", "turn", "role", "text", "fault"]
        batch = pd.DataFrame([(str(r[0]), str(r[1]), r[2], r[3], f) for talk in talks.values() for r, f in zip(talk, faults(talk))], columns=names)
        out = pd.concat(conversation_repair._repair(iter([batch[:7], batch[7:90], batch[90:]])))
        found = {int(c): list(zip(g.edit, g.role, g.text, g.fault)) for c, g in out.groupby("conv", sort=False)}
    else:
        draw.shuffle(rows)
        found = repaired(spark, rows)
    for conv, talk in talks.items():
        edits = "".join(e for e, *_ in found[conv])
        price = sum(conversation_repair.COSTS[e] + (f == "truncated" and e != "D") for e, _, _, f in found[conv])
        assert (price, edits) == cheapest(talk), talk
        kept = [r for e, r, _, _ in found[conv] if e != "D"]
        assert [r for r in kept if r != "system"] == ["user", "assistant"] * (len(kept) // 2)
        assert [t for e, _, t, _ in found[conv] if e != "I"] == [t for *_, t in talk]
        assert [f for e, _, _, f in found[conv] if e != "I"] == faults(talk)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "First?", "x"), (1, 0, "assistant", "Yes.", "x"), (1, 5, "user", "First?", "x"),  # NULL turns come first
        (2, 3, "user", "Twice.", None), (2, 3, "user", "Twice.", None), (2, 3, "assistant", "Once.", None),
        (None, 1, None, None, None), (None, 2, "user", "a" * 500_000 + ".", None),
        (3, None, "user", "Same.", None), (3, None, "user", "Same.", None),
    ]
    found = repaired(spark, rows)
    assert [(e, f) for e, _, _, f in found[1]] == [("K", None), ("K", None), ("D", "duplicate")]
    assert [(e, r, f) for e, r, _, f in found[2]] == [
        ("I", "user", None), ("K", "assistant", None), ("K", "user", None), ("D", "user", "duplicate"), ("I", "assistant", None)]
    assert [e for e, *_ in found[None]] == ["D", "K", "I"]
    assert [e for e, *_ in found[3]] == ["K", "D", "I"]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
