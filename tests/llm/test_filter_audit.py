"""The audit against filters applied one after another, in every order."""

from collections import Counter
from itertools import permutations

from helpers_llm import DOC_SCHEMA, documents

from widelog.llm.filter_audit import audit_filters, failed_filters
from widelog.llm.term_matrix import cells as shard_cells
from widelog.llm.term_matrix import row_sizes, term_matrix

LONG = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    LONG, LONG, "short text", None, "", " \n\t", "word " * 150, LONG.upper(), LONG + " #", "A# B#", "A# B#", LONG.replace(" ", "\x0b\r "),
    "é\xa0è ê " * 60, " ".join(["Same"] * 30 + [f"w{i}" for i in range(70)]), "x" * 300_000 + " " + LONG,
]


def plain(rows, labels):
    """Every count by applying the filters to lists of rows."""
    def fails(row, name):
        text = row[1] or ""
        words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        return {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": any((r[1] or "") == text and r[0] is not None and (row[0] is None or r[0] < row[0]) for r in rows),
        }[name]

    found = {}
    failed = [{name for name in "ABCDE" if fails(r, name)} for r in rows]
    for part in {r[3] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failed) if (r[3] or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                label = lambda k: sum(labels.get(i, (0, 0))[k] for i, _ in gone)
                found[part, "".join(order), step] = [len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine), label(0), label(1)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return found


def test_against_filters_in_turn(spark):
    langs = ["en", "de", None, ""]
    rows = [(i, t, "a", langs[i % 4]) for i, t in enumerate(TEXTS * 2)] + [(None, LONG, "a", "en"), (3, "short text", "a", "de"), (3, "short text", "a", "de")]
    labels = {i: (i % 3 > 0, i % 5 == 0) for i in range(0, 30, 2)}
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(0, 0, 0)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows).repartition(3).withColumnsRenamed({"source": "key", "n_chars": "n"})
    out = audit_filters(failed_filters(docs), marks).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in out} == plain(rows, labels)
    assert len(out) == 3 * 600


def test_empty_table(spark):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(failed_filters(spark.createDataFrame([], DOC_SCHEMA)), marks).collect() == []


def test_terms_have_one_number_in_all_shards(spark):
    texts = ["b a b", "a c", "", None, "c c c b", "d"]
    docs = documents(spark, list(enumerate(texts))).select("doc_id", "text").repartition(4)
    matrix = term_matrix(docs)
    cells = {}
    for shard in matrix.toArrow().to_batches():
        for k in range(len(shard)):
            starts, columns, counts = shard_cells({c: shard[c][k] for c in shard.schema.names})
            for i, doc in enumerate(shard["docs"][k].as_py()):
                span = slice(starts[i], starts[i + 1])
                cells[doc["doc_id"]] = dict(zip(columns[span].tolist(), counts[span].tolist()))
    number = {"d": next(iter(cells[5])), "c": next(k for k, n in cells[4].items() if n == 3), "b": next(k for k, n in cells[0].items() if n == 2)}
    number["a"] = next(k for k in cells[0] if k != number["b"])
    assert len(set(number.values())) == 4
    assert cells == {i: {number[w]: n for w, n in Counter((t or "").split()).items()} for i, t in enumerate(texts)}
    sizes = row_sizes(matrix).collect()
    assert {r.doc_id: (r.n_words, r.n_distinct) for r in sizes} == {0: (3, 2), 1: (2, 2), 2: (0, 0), 3: (0, 0), 4: (4, 2), 5: (1, 1)}
