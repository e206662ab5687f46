import random

from helpers_llm import DOC_SCHEMA, documents
from pyspark.sql import functions as F

from widelog.llm.line_runs import without_repeated_lines


def plainly(docs, least):
    """Deletes every line in a run of enough words that occurs earlier without overlap, by comparing all runs."""
    kept = {}
    order = sorted(docs)
    rows = {i: [x for x in t.split("\n") if x.split()] for i, t in order}
    seen = {}
    for i, _ in order:
        for s in range(len(rows[i])):
            for e in range(s + 1, len(rows[i]) + 1):
                seen.setdefault(tuple(rows[i][s:e]), []).append((i, s))
    for i, _ in order:
        gone = set()
        for s in range(len(rows[i])):
            for e in range(s + 1, len(rows[i]) + 1):
                run = rows[i][s:e]
                first = min(seen[tuple(run)])
                if sum(len(x.split()) for x in run) >= least and (first[0] != i or s >= first[1] + e - s) and first < (i, s):
                    gone |= set(range(s, e))
        kept[i] = [x for k, x in enumerate(rows[i]) if k not in gone]
    return kept


def test_matches_plain_comparison_of_all_runs(spark):
    r = random.Random(6)
    pool = [f"line {i} " + "w " * r.randrange(4) for i in range(7)] + [f"only {i}" for i in range(200)]
    pick = lambda: r.choice(pool[:7]) if r.random() < 0.9 else r.choice(pool)
    docs = [(i, "\n".join(pick() for _ in range(r.randrange(1, 14)))) for i in range(40)]
    docs += [(50 + i, docs[i][1]) for i in range(5)]
    out = without_repeated_lines(documents(spark, docs), 12).collect()
    got = {x.doc_id: [y for y in x.text.split("\n") if y.split()] for x in out}
    want = plainly(docs, 12)
    assert got == want


def test_odd_rows(spark):
    passage = "\n".join(f"sentence {i} of a passage that many pages share." for i in range(8))
    rows = [(3, f"start\n{passage}\n\nend"), (7, f"other\n\n{passage}"), (9, passage), (9, passage), (None, passage), (1, None), (2, ""), (4, "long line\n" * 3000 + passage)]
    docs = documents(spark, rows).withColumn("gone", F.lit("mine"))
    out = without_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_deleted"]
    got = sorted((r.doc_id or 99, r.text, r.n_deleted) for r in out.collect() if r.doc_id not in (1, 4))
    assert got == [(2, "", 0), (3, rows[0][1], 0), (7, "other\n", 8), (9, "", 8), (9, "", 8), (99, "", 8)]
    assert [r.text for r in out.filter("doc_id = 1").collect()] == [None]
    assert without_repeated_lines(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
