import random

import pytest
from helpers_llm import DOC_SCHEMA, documents
from pyspark.sql import functions as F

from widelog.llm.mixing import mix_sources, source_targets


def shared_out(sizes, weights, cap):
    """Targets by repeated resharing of what exceeds the caps."""
    names = sorted(sizes)
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = total - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        level = rest / sum(w[s] for s in free) if free else 0
        over = [s for s in free if level * w[s] > cap * sizes[s]]
        if not over:
            return fixed | {s: level * w[s] for s in free}
        fixed |= {s: cap * sizes[s] for s in over}


def test_targets_match_repeated_resharing(spark):
    for seed in range(6):
        r = random.Random(seed)
        sizes = {f"s{i:02}": r.choice([0, 1, 10, 500, 4000]) + r.randrange(9) for i in range(r.randrange(1, 12))}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3).collect()
        want = shared_out(sizes, (5, 2, 1), 3)
        assert {x.source: pytest.approx(x.target) for x in rows} == want


def test_mix_meets_targets_and_repeats(spark):
    r = random.Random(1)
    rows = [(i, "w " * r.randrange(1, 40), "big" if i % 3 else f"s{i % 5}") for i in range(3000)]
    docs = documents(spark, rows)
    out = mix_sources(docs)
    got = out.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most")).collect()
    assert all(abs(x.taken - x.target) <= 20 and x.most <= 3 for x in got)
    again = mix_sources(docs.repartition(7))
    assert sorted(out.select("doc_id", "copies").collect()) == sorted(again.select("doc_id", "copies").collect())
    other = mix_sources(docs, seed=5)
    assert sorted(out.select("doc_id", "copies").collect()) != sorted(other.select("doc_id", "copies").collect())


def test_preferred_documents_are_taken_more_often(spark):
    docs = documents(spark, [(i, "a b c") for i in range(4000)] + [(i, "a b c", "b") for i in range(4000, 8000)])
    docs = docs.withColumn("liking", F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0))
    out = mix_sources(docs, weights=(1, 3), preference="liking").filter("source = 'a'")
    mean = {x[0]: x[1] for x in out.groupBy("liking").agg(F.avg("copies")).collect()}
    assert mean[3.0] == pytest.approx(0.75, abs=0.05) and mean[1.0] == pytest.approx(0.25, abs=0.05)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "a b", None), (2, "", "x"), (3, "word " * 5000, "x"), (4, "a", "x"), (4, "a", "x")]
    docs = documents(spark, rows).withColumn("size", F.lit("mine")).withColumn("rank", F.lit("kept"))
    out = mix_sources(docs)
    assert out.count() == 7 and out.filter("rank = 'kept'").count() == 7
    assert out.filter("text is null and size <> 0").count() == 0
    assert mix_sources(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
