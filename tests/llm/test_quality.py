"""The quality model on made-up texts: plain sentences against shouting and symbols."""

import random

import numpy as np
import pyarrow as pa
from helpers_llm import DOC_SCHEMA, documents
from pyspark.sql import functions as F

from widelog.llm.quality import FEATURES, Neighbours, bags, fit_quality_model, labelled_sample, quality_score, unit


def texts(n, seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeilmnorst") for _ in range(draw.randint(2, 8)))
    for i in range(n):
        words = [word() for _ in range(draw.randint(20, 200))]
        yield i % 2, " ".join(words).capitalize() + "." if i % 2 else " ".join(w.upper() + "!!" if i % 4 else w + "$$$" for w in words)


def test_held_out_texts(spark):
    rows = list(texts(400, 1))
    docs = documents(spark, [(i, t) for i, (_, t) in enumerate(rows)]).withColumn("label", F.lit("mine"))
    labels = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(rows) if i % 8 < 6] + [(9999, 1), (None, 1), (1, 0), (2, 7)], "doc_id long, quality int")
    sample = labelled_sample(docs, labels, per_label=100)
    assert 100 < sample.count() < 280
    model = fit_quality_model(sample)
    score = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(model, F.col("text")).alias("score")).collect()}
    assert all((score[i] >= 0.5) == q for i, (q, _) in enumerate(rows))


def test_votes_equal_a_plain_count():
    rows = list(texts(60, 2))
    found = np.concatenate(list(bags(pa.array([t for _, t in rows]))))
    labels, shares = np.array([q for q, _ in rows]), np.linspace(1, 3, 60)
    model = Neighbours.fit(found[:40], labels[:40], shares[:40])
    for bag, score in zip(found[40:], model.score(found[40:])):
        vector = unit((np.log1p(bag) * model.weights)[None])[0] @ model.directions
        near = sorted(((float(vector @ v / np.linalg.norm(vector)), i) for i, v in enumerate(model.vectors)), reverse=True)[:25]
        votes = [(max(s, 1e-3) ** 8 * shares[i], labels[i]) for s, i in near]
        assert abs(score - sum(v * q for v, q in votes) / sum(v for v, _ in votes)) < 1e-3


def test_odd_rows(spark):
    odd = [None, "", " \n", "Plain words in a row.", "x" * 400_000, "LOUD!! " * 50_000]
    docs = documents(spark, [(i % 5, t) for i, t in enumerate(odd)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = lambda model, rows: [r[0] for r in rows.select(quality_score(model, F.col("text"))).collect()]
    assert fit_quality_model(labelled_sample(docs, none)) is None
    assert scores(None, docs) == [0, 0, 0, 0.5, 0.5, 0.5]
    model = fit_quality_model(labelled_sample(docs, spark.createDataFrame([(0, 0), (3, 1)], "doc_id long, quality int")))
    assert scores(model, docs)[:3] == [0, 0, 0] and all(0 <= s <= 1 for s in scores(model, docs))
    assert scores(model, spark.createDataFrame([], DOC_SCHEMA)) == []
    assert next(bags(pa.array([None, ""], pa.string()))).shape == (2, FEATURES)
