import random

import numpy as np
from helpers_llm import DOC_SCHEMA, documents
from pyspark.sql import functions as F

from widelog.llm.language_id import ByteNetwork, fit_language_model, labelled_sample, predicted, train, windows

SYLLABLES = {"xa": "ka lo mi ren tu the".split(), "xb": "schö ver ung ka lich te".split(), "xc": "ção lo mos eu ren que".split()}


def prose(r, lang, n):
    """Made-up text of a made-up language."""
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randrange(1, 4))) for _ in range(n))


def test_gradients_match_differences():
    net, r = ByteNetwork.new(["a", "b", "c"]), np.random.default_rng(0)
    for p in net.parameters():
        p[:] = r.standard_normal(p.shape) * 0.2
    x, y = np.ascontiguousarray(windows("some text Of öther byte sequences, then a few more. " * 4).T)[:9], np.array([0, 1, 2, 1])[: -(-212 // 64)]
    y = np.resize(y, x.shape[1])
    _, slopes = net.gradients(x, y)
    for p, g in zip(net.parameters(), slopes):
        for at in np.argsort(-np.abs(g), axis=None)[:6]:
            old, step = p.flat[at], 1e-2
            p.flat[at] = old + step
            high = net.gradients(x, y)[0]
            p.flat[at] = old - step
            low = net.gradients(x, y)[0]
            p.flat[at] = old
            assert abs((high - low) / (2 * step) - g.flat[at]) < 0.02 * abs(g.flat[at]) + 2e-4


def test_held_out_accuracy_and_odd_rows(spark):
    r = random.Random(3)
    rows = [(i, prose(r, lang, r.randrange(5, 80)), "s", lang) for i, lang in enumerate(r.choices(list(SYLLABLES), k=900))]
    net = fit_language_model(documents(spark, [*rows, (0, None), (1, "text", "s", None)]).filter("lang <> 'en'"), rounds=120)
    assert net.languages == ["xa", "xb", "xc"]
    fresh = [(i, prose(r, lang, 12), "s", lang) for i, lang in enumerate(r.choices(list(SYLLABLES), k=300))]
    odd = [(1000, None), (1001, ""), (1002, "12 |\n !"), (1003, prose(r, "xb", 100_000).upper(), "s", "xb")]
    out = {x.doc_id: (x.p, x.lang) for x in documents(spark, [*fresh, *odd]).select("doc_id", "lang", predicted(net, F.col("text")).alias("p")).collect()}
    assert np.mean([out[i][0].lang == out[i][1] for i in range(300)]) > 0.97
    assert [tuple(out[i][0]) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert out[1003][0].lang == "xb"


def test_no_labels(spark):
    empty = spark.createDataFrame([], DOC_SCHEMA)
    net = fit_language_model(empty)
    docs = documents(spark, [(1, "some text")])
    assert docs.select(predicted(net, docs.text).alias("p")).first().p.lang == "und"
    assert train(["one"], ["xa"]).languages == ["xa"]


def test_copies_do_not_keep_a_language_from_the_sample(spark):
    rows = [(i, f"text {i % 3}", "s", "xa") for i in range(3000)]
    assert labelled_sample(documents(spark, rows), per_language=5).count() == 3
