"""What the corpus jobs return over a small set of tables, all made up, with NULLs and repeats."""

import hashlib
import math
import zlib

import pytest
from helpers_llm import DOC_SCHEMA

import corpus_pipeline
from widelog.llm import queries
from widelog.llm.common import stored

EN = "The old bridge was closed in the spring and it was not to be used by anyone for the rest of the year, though many asked."
DE = "Die alte Brücke wurde im Frühling geschlossen und durfte bis zum Ende des Jahres von niemandem mehr benutzt werden, obwohl viele fragten."
ITEM = "A train leaves at 9 with Anna on board. It runs 60 km before Anna gets off. How far has the train that left at 9 gone when it stops?"
TEXTS = [None, "", "12 34", EN + " " + ITEM, EN + " password=abcdefgh12"]
TEXTS += [f"{EN} Number {'x' * i} of {i} notes.\nA second line {i}." * (1 + i % 3) for i in range(40)] + [f"{DE} Nummer {'y' * i} von {i}." for i in range(40)] + [EN] * 5
DOCS = [(i, t, None if i % 9 == 0 else "de" if t and "Brücke" in t else "en", [None, "web", "book"][i % 3], len(t or "")) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    save("documents", DOCS, DOC_SCHEMA)
    save("benchmark", [(7, ITEM)], "item_id long, text string")
    save("labels", [(i, int(i % 2), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    save("pages", [(1, "u", f"<nav>Menu</nav><article><p>{EN}</p></article>"), (2, None, None)], "page_id long, url string, html string")
    return folder


def result(df, types):
    """Rows by id, once the first columns have these names and types."""
    assert df.dtypes[: len(types.split())] == [tuple(t.split(":")) for t in types.split()]
    return {r[0]: r for r in df.collect()}


def size(text):
    return len((text or "").split())


def test_mixed_sources(spark, tables):
    rows = result(queries.mixed_sources(spark, tables), "doc_id:bigint size:bigint source_size:bigint target:double taken:bigint")
    assert len(rows) == len(DOCS) and all(rows[i].size == size(t) and rows[i].taken <= 3 * size(t) for i, t in enumerate(TEXTS))
    assert math.isclose(sum({r.source: r.target for r in rows.values()}.values()), sum(map(size, TEXTS)))


def test_found_secrets(spark, tables):
    rows = result(queries.found_secrets(spark, tables), "doc_id:bigint n_assign:bigint n_access:bigint n_hex:bigint base_sha256:string spans:string")
    start = TEXTS[4].index("password")
    assert rows[4].n_assign == 1 and rows[4].base_sha256 == hashlib.sha256(f"assign:{start}:{len(TEXTS[4])}".encode()).hexdigest()
    assert rows[0].spans == "" and rows[0].base_sha256 == hashlib.sha256(b"").hexdigest() and len(rows) == len(DOCS)


def test_formatted_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi </s>"), (1, 1, "assistant", None), (2, 0, "assistant", "[INST]")], "conv_id long, turn long, role string, text string")
    rows = result(queries.formatted_conversations(turns), "conv_id:bigint n_turns:bigint turns_sha256:string loss_chars:bigint loss_sha256:string formatted_chars:bigint")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (rows[1].n_turns, rows[1].turns_sha256, rows[1].loss_chars) == (2, digest("user\nHi </s>\nassistant\n\n"), 0)
    assert (rows[2].loss_chars, rows[2].loss_sha256) == (6, digest("[INST]"))


def test_sharded_documents(spark, tables):
    rows = result(queries.sharded_documents(spark, tables), "doc_id:bigint size:bigint text_crc32:bigint law:string shard:int slot:bigint grown_shard:int")
    assert all((rows[i].size, rows[i].text_crc32) == (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS))
    slots = {}
    for r in rows.values():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(40))


def test_judged_lines(spark, tables):
    rows = result(queries.judged_lines(spark, tables), "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint n_repeat_words:bigint base_failed:boolean kept:boolean")
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (rows[i].base_failed and rows[i].kept)


def test_pages_leaks_lines_and_copies(spark, tables):
    pages = result(queries.page_articles(spark, tables), "page_id:bigint url:string text:string n_chars:bigint")
    assert (pages[1].text, pages[1].n_chars, pages[2].text) == (EN, len(EN), "")
    assert [(r.doc_id, r.item_id) for r in queries.leaked_items(spark, tables).collect()] == [(3, 7)]
    assert queries.deduplicated_lines(spark, tables).count() == len(DOCS)
    groups = result(queries.near_duplicate_groups(spark, tables), "doc_id:bigint fingerprint:string component_id:bigint")
    last = len(DOCS) - 1
    assert {groups[i].component_id for i in range(last - 4, last + 1)} == {groups[last].component_id} and groups[0].fingerprint == groups[1].fingerprint == "0" * 16


def test_learned_results_and_held_out_rows(spark, tables):
    langs = result(queries.predicted_languages(spark, tables), "doc_id:bigint held_out:boolean lang_pred:string score:double")
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in langs.items()) and langs[2].lang_pred == langs[0].lang_pred == "und"
    assert all(langs[i].lang_pred == ("de" if "Brücke" in t else "en") for i, t in enumerate(TEXTS) if size(t) > 10)
    scores = result(queries.scored_documents(spark, tables), "doc_id:bigint held_out:boolean score:double predicted:int")
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for i, r in scores.items())
    audit = queries.filter_interactions(spark, tables)
    assert audit.columns == "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split() and audit.count() == 3 * 600


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, tables)
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        if name != "shard":
            assert docs.schema.names == before.schema.names
            docs = stored(docs, "stage")
    assert not {0, 1, 2} & set(kept["language"]) and len(kept["language"]) == len(DOCS) - 3
    assert set(kept["near_duplicates"]) < set(kept["language"]) and not set(range(len(DOCS) - 4, len(DOCS))) & set(kept["near_duplicates"])
    assert set(kept["near_duplicates"]) - set(kept["benchmark"]) == {3} & set(kept["near_duplicates"])
    assert set(kept["mix"]) <= set(kept["benchmark"]) and kept["shard"] == kept["mix"]
