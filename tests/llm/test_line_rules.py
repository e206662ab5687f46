import re

from helpers_llm import DOC_SCHEMA, documents
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from widelog.llm.line_rules import clean_lines, measured

WORD = r"[^\x20\x09-\x0D]+"
PROSE = "The river was wide and slow in the morning. Nobody had crossed it for years."


def counts(text):
    """The measures of a text, counted plainly."""
    text = text or ""
    w = re.findall(WORD, text)
    seen, covered = {}, set()
    for i in range(len(w) - 2):
        seen.setdefault(tuple(w[i : i + 3]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered |= {i + d for i in at for d in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text("ab é\n\t\x0b|#\xa0", max_size=60), max_size=30))
def test_measures_match_plain_counts(spark, texts):
    out = measured(documents(spark, list(enumerate([*texts, None, "x y z " * 900]))))
    for r in out.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text)


def test_prose_stays_and_junk_goes(spark):
    rows = {
        "prose": PROSE,
        "mixed": f"Home | News | Sport\n{PROSE}\n{PROSE}\nAll rights reserved.",
        "menu": "Home | News | Sport\nAbout | Contact | Help",
        "shouting": "BUY!! NOW!! CHEAP!! PRICES!! TODAY.!!",
        "symbols": "one$$$ two%%% three&&& four*** five.",
        "bare": "just some words without an end",
    }
    docs = documents(spark, [(i, t, n) for i, (n, t) in enumerate(rows.items())])
    out = {r.source: r for r in clean_lines(docs).collect()}
    assert {n for n, r in out.items() if r.kept} == {"prose", "mixed"}
    assert out["mixed"].clean_text == f"{PROSE}\n{PROSE}"


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (1, None), (None, ""), (2, "\n \n"), (3, f"{PROSE}\n" * 3000)]).withColumn("before", F.lit("mine"))
    out = clean_lines(docs).collect()
    assert [r.kept for r in sorted(out, key=lambda r: len(r.clean_text))] == [False] * 4 + [True]
    assert all(r.before == "mine" for r in out)
    assert clean_lines(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
