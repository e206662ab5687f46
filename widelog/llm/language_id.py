"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives every byte a probability
for each language, and a document the mean over its bytes.  Whole texts are read, in windows
that are run side by side.  It is trained here, in numpy, by backpropagation through time.

Gates use a piecewise linear sigmoid and states ``x / (1 + |x|)``: both need no exponential,
which would cost more than the rest of the network.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelog.llm.common import counted, stored

#: Result for texts without a letter.
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Bytes read as one sequence, sequences run side by side, and units per direction.
WINDOW, BATCH, UNITS = 64, 1024, 8
#: Bytes of text whose windows are held at once.
BLOCK = 4_000_000


def windows(text: str) -> np.ndarray:
    """A text's bytes in rows of ``WINDOW``, the last filled up with zeros."""
    data = np.frombuffer(text.lower().replace("\0", " ").encode("utf-8", "replace"), np.uint8)
    out = np.zeros(-(-len(data) // WINDOW) * WINDOW, np.uint8)
    out[: len(data)] = data
    return out.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """The parameters.  The leading axes of the first two are what they feed (update gate,
    reset gate, candidate state) and the direction.

    ``bytes_in`` (3, 2, 256, units) and ``state_in`` (3, 2, units, units) make the next state;
    ``out`` (languages, 2 units) and ``bias`` read both directions at one position.
    """

    languages: list[str]
    bytes_in: np.ndarray
    state_in: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        net = cls(languages, draw(3, 2, 256, UNITS), draw(3, 2, UNITS, UNITS), draw(len(languages), 2 * UNITS), np.zeros((len(languages), 1), np.float32))
        net.bytes_in[:2] = 0.25 * net.bytes_in[:2] + 0.5  # gates start half open
        return net

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes_in, self.state_in, self.out, self.bias]

    def read(self, x: np.ndarray, tape: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward states (time, batch, units) at each byte of ``x`` (time, batch).

        ``tape`` keeps what each step computed, for training.  All steps write to the same
        few arrays, which stay in the processor's cache.
        """
        time, batch = x.shape
        tables = self.bytes_in.reshape(3, 512, UNITS)
        at = np.concatenate([x, x[::-1].astype(np.intp) + 256], axis=1)
        states = np.zeros((time + 1, 2, batch, UNITS), np.float32)
        given, own = np.empty((2, 3, 2, batch, UNITS), np.float32)
        size = np.empty((2, batch, UNITS), np.float32)
        gates, new = given[:2], given[2]
        for t in range(time):
            h = states[t]
            for part, table in zip(given, tables):
                np.take(table, at[t], axis=0, out=part.reshape(-1, UNITS), mode="clip")
            np.matmul(h, self.state_in, out=own)
            gates += own[:2]
            np.clip(gates, 0, 1, out=gates)
            new += np.multiply(gates[1], own[2], out=size)
            np.abs(new, out=size)
            size += 1
            new /= size
            if tape is not None:
                tape.append((h, given.copy(), own[2].copy()))
            new -= h
            new *= gates[0]
            np.add(h, new, out=states[t + 1])
        return states[1:, 0], states[:0:-1, 1]

    def label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Probabilities (languages, time, batch) of each position."""
        p = self.out[:, :UNITS] @ forward.reshape(-1, UNITS).T
        p += self.out[:, UNITS:] @ backward.reshape(-1, UNITS).T
        p += self.bias
        p -= p.max(axis=0)
        np.exp(p, out=p)
        p /= p.sum(axis=0)
        return p.reshape(-1, *forward.shape[:2])

    def gradients(self, x: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean loss of all positions of ``x`` (time, batch) and its gradients, back through time."""
        tape: list = []
        ways = self.read(x, tape)
        p = self.label(*ways)
        real = (x > 0).astype(np.float32)
        real /= max(1.0, real.sum())
        truth = np.eye(len(self.languages), dtype=np.float32)[language].T[:, None, :]
        loss = -float((np.log(np.maximum(p, 1e-9)) * truth * real).sum())
        error = (p - truth) * real
        d_out = np.concatenate([np.tensordot(error, way, ((1, 2), (0, 1))) for way in ways], axis=1)
        d_forward, d_backward = (np.tensordot(error, part, (0, 0)) for part in (self.out[:, :UNITS], self.out[:, UNITS:]))
        d_bytes, d_state = np.zeros_like(self.bytes_in), np.zeros_like(self.state_in)
        back = np.zeros((2, x.shape[1], UNITS), np.float32)
        every = np.arange(256)[:, None]
        for t in reversed(range(len(x))):
            h, (update, reset, new), own = tape[t]
            back = back + np.stack([d_forward[t], d_backward[len(x) - 1 - t]])
            d_new = back * update * (1 - np.abs(new)) ** 2
            d_update = back * (new - h) * ((update > 0) & (update < 1))
            d_reset = d_new * own * ((reset > 0) & (reset < 1))
            d_own = np.stack([d_update, d_reset, d_new * reset])
            d_state += h.transpose(0, 2, 1) @ d_own
            d_bytes += np.stack([x[t] == every, x[len(x) - 1 - t] == every]).astype(np.float32) @ np.stack([d_update, d_reset, d_new])
            back = back * (1 - update) + (d_own @ self.state_in.transpose(0, 1, 3, 2)).sum(axis=0)
        return loss, [d_bytes, d_state, d_out, error.sum(axis=(1, 2))[:, None]]

    def pooled(self, texts: list[str]) -> np.ndarray:
        """The mean probabilities (texts, languages) over each text's bytes."""
        rows = [windows(t) for t in texts]
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        flat = np.concatenate(rows) if rows else np.zeros((0, WINDOW), np.uint8)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(flat), BATCH):
            x = np.ascontiguousarray(flat[i : i + BATCH].T)
            sums = (self.label(*self.read(x)) * (x > 0)).sum(axis=1).T
            np.add.at(total, owner[i : i + BATCH], sums)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train(texts: list[str], languages: list[str], rounds: int = 200, seed: int = 0) -> ByteNetwork:
    """A network fitted to labelled texts by Adam, in batches with equal numbers of each language."""
    names = sorted(set(languages))
    net, r = ByteNetwork.new(names, seed), np.random.default_rng(seed)
    if len(names) < 2:
        return net
    rows = [windows(t) for t in texts]
    of = [np.concatenate([w for w, l in zip(rows, languages) if l == n] or [windows(" ")]) for n in names]
    each = max(1, 256 // len(names))
    truth = np.repeat(np.arange(len(names)), each)
    first, second = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    for k in range(1, rounds + 1):
        x = np.concatenate([w[r.integers(0, len(w), each)] for w in of]).T
        _, slopes = net.gradients(np.ascontiguousarray(x), truth)
        rate = 0.02 * (1 - k / (rounds + 1))
        for p, g, a, b in zip(net.parameters(), slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p -= rate * (a / (1 - 0.9**k)) / (np.sqrt(b / (1 - 0.99**k)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, per_language: int = 400, length: int = 512, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """About ``per_language`` passages of ``length`` characters for each non-NULL language.

    Documents are drawn by a hash of their text, passages from anywhere in it, so the sample
    is the same on every run and bounded whatever the size of the corpus.
    """
    h = F.xxhash64(F.lit("sample"), F.col(text_col))
    rows = docs.filter(F.col(lang_col).isNotNull() & F.rlike(F.col(text_col), F.lit(r"\p{L}"))).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), h.alias("h"))
    # The counts go to the texts: shuffled by language, most texts could meet in one task.
    # Copies are drawn together, so they count once.
    counts = counted(stored(rows.groupBy("lang").agg(F.count_distinct("h").alias("count")), "language_counts"))
    chosen = rows.join(counts, "lang").filter(F.pmod("h", F.lit(1_000_003)) < F.lit(per_language * 1_000_003.0) / F.col("count"))
    start = F.pmod(F.shiftright("h", 20), F.greatest(F.length("text") - length, F.lit(1))) + 1
    return chosen.select("lang", F.substring("text", start, F.lit(length)).alias("text")).distinct()


def fit_language_model(docs: DataFrame, per_language: int = 400, rounds: int = 200, **columns) -> ByteNetwork:
    """A network trained on :func:`labelled_sample` of ``docs``."""
    sample = sorted(tuple(r) for r in labelled_sample(docs, per_language, **columns).collect())
    return train([t for _, t in sample], [lang for lang, _ in sample], rounds)


def predicted(net: ByteNetwork, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    ``score`` is the mean probability of ``lang`` over the text's bytes.  Texts that are
    NULL or have no letter, and all texts if the network knows no language, give ``und``
    and score 0.
    """

    @F.pandas_udf("lang string, score double")
    def column(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if net.languages and t and LETTER.search(t)]
        while known:
            held = 0
            for n, i in enumerate(known, 1):
                held += len(texts.iat[i])
                if held > BLOCK:
                    break
            block, known = known[:n], known[n:]
            p = net.pooled([texts.iat[i] for i in block])
            best = p.argmax(axis=1)
            lang[block], score[block] = np.array(net.languages, object)[best], p[np.arange(len(block)), best]
        return pd.DataFrame({"lang": lang, "score": score.clip(0, 1)})

    return column(text)
