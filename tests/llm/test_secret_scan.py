"""All credentials here are made up for the tests."""

import random
import re
import string
import time

from helpers_llm import DOC_SCHEMA, documents
from pyspark.sql import functions as F

from widelog.llm.secret_scan import KINDS, fit_string_models, labelled_strings, pattern_spans, secrets


def plain_spans(text):
    """The patterns as they are stated, with failing matches dropped afterwards."""
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    out = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(out + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_patterns_match_their_statement():
    r = random.Random(4)
    parts = ["password", "Token", "API_KEY", "ſecret", "toKen", "=", ": ", '"', "' ", "abc", "AKIA", "AKIAAKIA", "0123456789ABCDEF", "deadbeef" * 3, "é ", "f00d" * 4, "x"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randrange(1, 12)))
        assert pattern_spans(text) == plain_spans(text)


def test_random_strings_are_told_from_names(spark):
    r = random.Random(5)
    draw = lambda n: "".join(r.choices(string.ascii_letters + string.digits, k=n))
    names = "reader writer table shard index column stream window update token value report".split()
    samples = [(1, draw(24)) for _ in range(400)] + [(0, f"{a}_{b}{i}") for a in names for b in names for i in (1, 22)]
    ratio = fit_string_models(spark.createDataFrame(samples, "label int, string string"))
    rows = [(i, f"é see {draw(30)} there") for i in range(100)] + [(i, f"see {r.choice(names)}_{r.choice(names)}_{r.choice(names)}_{i} there") for i in range(100, 200)]
    out = {x.doc_id: x.s for x in documents(spark, rows).select("doc_id", secrets(ratio, F.col("text")).alias("s")).collect()}
    assert sum([tuple(x) for x in out[i]] == [(6, 3, 36)] for i in range(100)) >= 97
    assert sum(len(out[i]) for i in range(100, 200)) <= 3


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (1, None), (2, ""), (3, "word " * 200_000 + "password=abcdefgh12"), (None, "secret: short")])
    ratio = fit_string_models(labelled_strings(docs))
    out = sorted((len(r.s), [KINDS[x.kind] for x in r.s]) for r in docs.select(secrets(ratio, F.col("text")).alias("s")).collect())
    assert out == [(0, [])] * 4 + [(1, ["assign"])]
    empty = spark.createDataFrame([], DOC_SCHEMA)
    assert not fit_string_models(labelled_strings(empty)).any()


def test_long_lines_and_many_secrets_take_linear_time(spark):
    ratio = fit_string_models(spark.createDataFrame([(1, "x9Kq2LmZ8vT4"), (0, "reader_table")], "label int, string string"))
    texts = ["-" * 1_000_000, "a1" + "-" * 500_000, "token=abcdefgh12 some_reader_table_12345 " * 100_000]
    out = documents(spark, list(enumerate(texts))).select("doc_id", F.size(secrets(ratio, F.col("text"))).alias("n"))
    start = time.monotonic()
    found = {r.doc_id: r.n for r in out.collect()}
    assert found[0] == 0 and found[2] >= 100_000 and time.monotonic() - start < 60
