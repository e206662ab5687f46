"""Secret scans: fixed patterns, and character models that tell random strings from names.

Patterns find credentials in their usual forms.  Others are found by how they are spelt:
two first-order Markov models of characters, one of random strings and one of ordinary
words and identifiers, are compared by the log-likelihood ratio of each candidate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns by kind with the least length of the group that counts.  Longest runs come first,
#: so a run is judged once, as a whole.
ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
ASSIGNED = 8
KINDS = ("assign", "access", "hex", "random")
#: A string that may be random: long, with a letter and a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
ORDINARY = re.compile(r"[A-Za-z0-9_-]{4,}")
#: Characters the models know: ASCII, with 0 as the start and end.
SYMBOLS = 128


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each match of a pattern, in order; offsets are in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def labelled_strings(docs: DataFrame, documents: int = 50_000, text_col: str = "text") -> DataFrame:
    """Training strings from about ``documents`` documents: ``label``, ``string`` and ``n``.

    Label 1 are values that a pattern marks as secret, label 0 all other words of four or
    more characters.  Documents are drawn by a hash of their text, so reruns agree.
    """
    share = documents / max(1, docs.count())
    drawn = docs.select(F.col(text_col).alias("text")).filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[tuple[int, str]] = Counter()
            for text in batch["text"].dropna():
                at = 0
                for start, kind, end in pattern_spans(text):
                    value = text[start:end]
                    seen[1, ASSIGN.match(value)[1] if kind == 0 else value.removeprefix("AKIA")] += 1
                    seen.update((0, w) for w in ORDINARY.findall(text[at:start]))
                    at = max(at, end)
                seen.update((0, w) for w in ORDINARY.findall(text[at:]))
            yield pd.DataFrame([(k, s, n) for (k, s), n in seen.items()], columns=["label", "string", "n"])

    return drawn.mapInPandas(strings, "label int, string string, n long")


def _steps(strings: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring characters as numbers, with the row each comes from."""
    codes = [np.frombuffer(f"\0{s}\0".encode("ascii", "replace"), np.uint8).astype(np.int64) for s in strings]
    pairs = [c[:-1] * SYMBOLS + c[1:] for c in codes]
    return np.concatenate([np.zeros(0, np.int64), *pairs]), np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])


def fit_string_models(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio, random over ordinary, of each character after each other.

    ``samples`` has ``label`` (1: random), ``string`` and optionally its count ``n``.  Steps
    are counted where the strings are, and only sums for pairs of characters are gathered.
    """
    samples = samples if "n" in samples.columns else samples.withColumn("n", F.lit(1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps, row = _steps(batch["string"])
            label = batch["label"].to_numpy()[row]
            sums = np.bincount(label * SYMBOLS**2 + steps, batch["n"].to_numpy()[row], 2 * SYMBOLS**2)
            yield pd.DataFrame({"cell": np.flatnonzero(sums), "n": sums[sums > 0].astype(np.int64)})

    cells = samples.filter("label in (0, 1) and string is not null").select("label", "string", "n").mapInPandas(count, "cell long, n long")
    counts = np.zeros((2, SYMBOLS, SYMBOLS))
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        counts.flat[cell] = n
    if not counts.sum(axis=(1, 2)).all():
        return np.zeros((SYMBOLS, SYMBOLS))
    # Steps that neither model has seen lean on how common the next character is.
    common = counts.sum(axis=1, keepdims=True) + 0.1
    counts += 5 * common / common.sum(axis=2, keepdims=True)
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return random - ordinary


def randomness(ratio: np.ndarray, strings: pd.Series) -> np.ndarray:
    """The mean log-likelihood ratio per character of each string; above 0 it looks random."""
    steps, row = _steps(strings)
    return np.bincount(row, ratio.flat[steps], len(strings)) / np.maximum(1, np.bincount(row, minlength=len(strings)))


def secrets(ratio: np.ndarray, text: Column, threshold: float = 1.0) -> Column:
    """An array of ``start``, ``kind`` (an index into ``KINDS``) and ``end`` for each text.

    All pattern matches are in it, and candidates outside them whose randomness is above
    ``threshold``.  NULL and empty texts have none.
    """

    @F.pandas_udf("array<struct<start: int, kind: int, end: int>>")
    def column(texts: pd.Series) -> pd.Series:
        found = [pattern_spans(t or "") for t in texts]
        free = []
        for i, t in enumerate(texts):
            # Both come in order, so they are gone through side by side.
            spans, reach = iter([*found[i], (len(t or ""), 0, 0)]), 0
            start, _, end = next(spans)
            for m in CANDIDATE.finditer(t or ""):
                while start < m.end():
                    reach = max(reach, end)
                    start, _, end = next(spans)
                if reach <= m.start():
                    free.append((i, m.start(), m.end(), m[0]))
        for (i, start, end, _), score in zip(free, randomness(ratio, pd.Series([f[3] for f in free], dtype=object))):
            if score > threshold:
                found[i].append((start, 3, end))
        return pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in sorted(f)] for f in found])

    return column(text)
