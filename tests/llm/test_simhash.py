import random

import numpy as np
import xxhash
from helpers_llm import DOC_SCHEMA, documents

from widelog.llm.components import components
from widelog.llm.simhash import fingerprint, keep_one, linked_fingerprints, near_duplicates


def plain_fingerprint(text):
    w = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, distance=3):
    """Smallest reachable id by comparing every pair."""
    at = {i: i for i in range(len(ids))}
    def top(i):
        while at[i] != i:
            i = at[i]
        return i
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((top(i), top(j)), key=lambda k: ids[k])
                at[b] = a
    return {ids[i]: ids[top(i)] for i in range(len(ids))}


def test_fingerprint_matches_plain_counting():
    r = random.Random(0)
    texts = [None, "", " \n", "One", "one TWO", "Éa b\x0bC"] + [" ".join(r.choices("a B cc ée dd".split(), k=n)) for n in range(3, 60, 7)]
    assert [fingerprint(t, 3) for t in texts] == [plain_fingerprint(t) for t in texts]


def scattered(r, n):
    """Fingerprints with chains and dense balls of near neighbours among them."""
    out = [r.getrandbits(64) for _ in range(n // 4)]
    while len(out) < n:
        x = r.choice(out[-n // 3 :])
        for b in r.sample(range(64), r.randrange(0, 5)):
            x ^= 1 << b
        out.append(x)
    return list(dict.fromkeys(out))


def test_trie_join_finds_every_component(spark):
    for seed, subtrie in ((1, 20_000), (2, 4)):
        prints = scattered(random.Random(seed), 500)
        rows = [(int(np.uint64(x).view(np.int64)),) for x in prints]
        pairs = linked_fingerprints(spark.createDataFrame(rows, "fp long"), 3, subtrie)
        got = {r.node: r.component for r in components(pairs).collect()}
        signed = [r[0] for r in rows]
        want = plain_components(signed, [x & (2**64 - 1) for x in signed])
        assert {i: got.get(i, i) for i in signed} == want


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base.upper()), (9, base + " end"), (4, "quite another text of some words"), (7, None), (8, ""), (None, "alone here now")]
    out = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in out} == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 7, None: None}
    assert {r.fingerprint for r in out if r.doc_id in (7, 8)} == {"0" * 16}
    docs = documents(spark, [*rows, (3, base.upper()), (4, None)])
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "4", "None"]
    assert near_duplicates(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
