"""Quality by nearest labelled neighbours among latent-semantic vectors.

A text is counted as a bag of hashed features: its words, their shapes (``Xx!`` for ``Yes!``),
how often words recur and how long it is.  The main directions of a labelled sample, by singular
value decomposition, turn such bags into short vectors.  All labelled vectors are sent to every
executor, where each document is compared with every one of them, in blocks, and its nearest
neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog.llm.common import WORD, counted, stored
from widelog.llm.term_matrix import counted_terms

#: Hashed features, of which the last ones are for how often words recur and for the length.
FEATURES, LEVELS = 4096, 24
#: Length of the vectors, neighbours that vote, and texts compared at once.
DIRECTIONS, NEIGHBOURS, BLOCK = 64, 25, 1000
#: A neighbour's vote is its similarity to this power.
SHARPNESS = 8
#: Each letter case or digit run of a word becomes one sign.
SHAPES = ((r"\p{Lu}+", "X"), (r"[^\PLX]+", "x"), (r"\p{N}+", "9"))


def bags(texts: pa.Array) -> Iterator[np.ndarray]:
    """Feature counts of ``texts``, in blocks of rows."""
    starts, columns, counts, terms = counted_terms(texts)
    shape = terms
    for run, sign in SHAPES:
        shape = pc.replace_substring_regex(shape, run, sign)
    hashed = lambda a: pd.util.hash_array(a.to_numpy(zero_copy_only=False).astype(object)) % (FEATURES - 2 * LEVELS)
    word, form = (hashed(a).astype(np.int64) if len(a) else np.zeros(0, np.int64) for a in (pc.utf8_lower(terms), pc.binary_join_element_wise(shape, "", " ")))
    level = lambda n: np.minimum(np.log2(n + 1).astype(np.int64), LEVELS - 1)
    for i in range(0, len(texts), BLOCK):
        at = starts[i : i + BLOCK + 1]
        cells = slice(at[0], at[-1])
        row, n = np.repeat(np.arange(len(at) - 1), np.diff(at)) * FEATURES, counts[cells]
        total = np.add.reduceat(np.append(counts, 0), at[:-1]) * (np.diff(at) > 0)
        length = np.arange(len(at) - 1) * FEATURES + FEATURES - LEVELS + level(total)
        places = np.concatenate([row + word[columns[cells]], row + form[columns[cells]], row + FEATURES - 2 * LEVELS + level(n), length])
        weights = np.concatenate([n, n, n, np.ones(len(length))])
        yield np.bincount(places, weights, (len(at) - 1) * FEATURES).reshape(-1, FEATURES).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Labelled vectors: ``weights`` (features) and ``directions`` (features, length) make a bag's vector."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(cls, bags: np.ndarray, labels: np.ndarray, shares: np.ndarray, seed: int = 0) -> Neighbours:
        """From feature counts, 0 or 1 for each, and how many documents each stands for."""
        seen = (bags > 0).sum(axis=0)
        weights = np.log((1 + len(bags)) / (1 + seen)).astype(np.float32) + 0.1
        rows = unit(np.log1p(bags) * weights)
        # Subspace iteration finds the first singular vectors without all the others.
        directions = np.random.default_rng(seed).standard_normal((rows.shape[1], DIRECTIONS)).astype(np.float32)
        for _ in range(8):
            directions = np.linalg.qr(rows.T @ (rows @ directions))[0]
        return cls(weights, directions, unit(rows @ directions), labels.astype(np.float32), shares.astype(np.float32))

    def score(self, bags: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each bag's nearest neighbours."""
        near = unit(unit(np.log1p(bags) * self.weights) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        at = np.argpartition(near, -k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(near, at, axis=1), 1e-3) ** SHARPNESS * self.votes[at]
        return (votes * self.labels[at]).sum(axis=1) / votes.sum(axis=1)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 2000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Texts of about ``per_label`` documents of each label, 0 or 1, with ``share``, how many each stands for.

    Documents are drawn by a hash of their id, so reruns agree.  Of several labels of one
    document the larger counts.  Other labels and documents without an id or label are left out.
    """
    marks = labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label")).filter("label in (0, 1)")
    marks = stored(marks, "quality_labels")
    n = {r.label: r["count"] for r in marks.groupBy("label").count().collect()}
    share = F.coalesce(*(F.when(F.col("label") == label, max(1.0, count / per_label)) for label, count in n.items()), F.lit(1.0))
    drawn = marks.withColumn("share", share).filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) * F.col("share") < 1_000_003)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(counted(stored(drawn, "quality_sample")), "id").select("label", "share", "text")


def fit_quality_model(sample: DataFrame) -> Neighbours | None:
    """A model from :func:`labelled_sample`; None if the sample is empty.

    Texts are counted where they are, and only their features are gathered.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in bags(batch["text"]):
                places = [np.flatnonzero(bag) for bag in block]
                part = batch.slice(at, len(block))
                at += len(block)
                columns = [part["label"], part["share"], pa.array(places, pa.list_(pa.int32())), pa.array([b[p] for b, p in zip(block, places)], pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["label", "share", "places", "counts"])

    found = sample.select(F.col("label").cast("int"), F.col("share").cast("double"), "text").mapInArrow(count, "label int, share double, places array<int>, counts array<float>")
    rows = sorted(tuple(r) for r in found.collect())
    if not rows:
        return None
    filled = np.zeros((len(rows), FEATURES), np.float32)
    for bag, (_, _, places, counts) in zip(filled, rows):
        bag[places] = counts
    return Neighbours.fit(filled, np.array([r[0] for r in rows]), np.array([r[1] for r in rows]))


def quality_score(model: Neighbours | None, text: Column) -> Column:
    """The likelihood, 0 to 1, that a text has label 1.

    Texts without a word score 0, and all others 0.5 if there is no model.
    """
    if model is None:
        return F.when(F.rlike(F.coalesce(text, F.lit("")), F.lit(WORD)), 0.5).otherwise(0.0)
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        scores = [np.where(bag[:, :-LEVELS].any(axis=1), sent.value.score(bag), 0) for bag in bags(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]).clip(0, 1))

    return column(text)
