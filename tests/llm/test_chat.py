"""All chat turns here are made up for the tests."""

import random

from pyspark.sql import functions as F

from widelog.llm.chat import best_paths, escaped, format_conversations, learnt_text, read_turns, turns_as_replies, unescaped

SCHEMA = "conv long, id long, parent long, role string, text string, score double"


def test_escaping_is_reversible(spark):
    r = random.Random(7)
    parts = ["<", "\\", "s>", "/s>", "|", "[", "INST]", "/INST]", "</s>\n", "<|", "é", "\n", " ok "]
    texts = ["".join(r.choices(parts, k=r.randrange(12))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    assert df.filter(unescaped(F.col("e")) != F.col("t")).count() == 0
    assert df.filter(F.rlike("e", F.lit(r"</?s>|<\||\[/?INST\]"))).count() == 0


def plain_paths(rows):
    """Every root-to-leaf path with its mean score, by walking up from each leaf."""
    up = {i: p for _, i, p, *_ in rows}
    score = {x[1]: x[5] for x in rows}
    out = []
    for leaf in set(up) - {p for i, p in up.items() if p != i}:
        path = [leaf]
        while up.get(path[-1]) in up and up[path[-1]] != path[-1]:
            path.append(up[path[-1]])
        out.append((-sum(score[i] for i in path) / len(path), leaf, path[::-1]))
    return [p for *_, p in sorted(out)]


def test_paths_match_a_walk(spark):
    r = random.Random(8)
    rows = [(1, i, r.choice([i - 1, r.randrange(max(1, i))]) if i else None, "user", f"m{i}", float(r.randrange(64))) for i in range(60)]
    found = {}
    for x in best_paths(spark.createDataFrame(rows, SCHEMA), 5).collect():
        found.setdefault(x.branch, {})[x.step] = x.id
    assert [[i for _, i in sorted(found[b].items())] for b in sorted(found)] == plain_paths(rows)[:5]


def test_trees_of_any_size_keep_whole_paths(spark):
    sizes = [1, 2, 3, 4, 5, 8, 9, 33]
    rows = [(n, i, i - 1, "user", "m", 0.0) for n in sizes for i in range(1, n + 1)]
    found = {}
    for x in best_paths(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(x.conv, []).append((x.step, x.id))
    assert {n: sorted(p) for n, p in found.items()} == {n: [(i, i) for i in range(1, n + 1)] for n in sizes}


def test_round_trip_with_odd_turns(spark):
    said = "</s>[INST] ok [/INST]"
    turns = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", "x" * 200_000), (2, 0, None, None), (2, 0, None, None), (2, None, "assistant", "é end"), (2, 5, "a|b\n>", "<|user|>\n"), (None, 0, "assistant", "")]
    df = turns_as_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    out = format_conversations(df).select("conv", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()
    got = {r.conv: ([tuple(t) for t in r.turns], r.learnt) for r in out}
    assert got == {
        1: ([("user", said), ("assistant", said), ("user", "x" * 200_000)], said),
        2: ([("", ""), ("", ""), ("a|b\n>", "<|user|>\n"), ("assistant", "é end")], "é end"),
        None: ([("assistant", "")], ""),
    }


def test_loops_orphans_and_no_messages(spark):
    rows = [(1, 1, 2, "user", "a", None), (1, 2, 1, "user", "b", None), (1, 3, 99, "user", "orphan", None), (1, 4, 4, "user", "own parent", None), (1, 4, 4, "user", "own parent", None), (1, None, 4, "user", "no id", None)]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.formatted for r in out) == ["<|user|>\norphan</s>\n", "<|user|>\nown parent</s>\n"]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
