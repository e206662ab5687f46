"""A sparse document-term matrix in shards of compressed sparse rows, with one dictionary for all.

Texts are split and counted in Arrow batches.  Each batch becomes one shard, whose columns are
first numbered within the shard.  Then the distinct terms of all shards, far fewer than the
words, meet by a hash of the term to be numbered for the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widelog.llm.common import stored

#: Terms are numbered in at least so many parts, each of at most about so many rows.
PARTS, PART_ROWS = 64, 2_000_000
#: Texts that are split at once.
SPLIT = 500

SIZES = T.ArrayType(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())]))


def counted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Compressed sparse rows of ``texts``: row starts, columns, counts, and each column's term.

    Terms are longest runs of characters other than the six ASCII white-space characters.
    NULL texts have none.
    """
    parts, rows = [], []
    for i in range(0, max(1, len(texts)), SPLIT):
        split = pc.ascii_split_whitespace(pc.fill_null(texts.slice(i, SPLIT), ""))
        words = pc.list_flatten(split)
        real = pc.not_equal(words, "")
        parts.append(pc.dictionary_encode(words.filter(real)))
        rows.append(pc.list_parent_indices(split).filter(real).to_numpy() + i)
    parts = pa.chunked_array(parts).unify_dictionaries().chunks
    terms = parts[0].dictionary
    width = max(1, len(terms))
    cells = np.concatenate([row * width + part.indices.to_numpy() for row, part in zip(rows, parts)])
    cells.sort()
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    counts = np.diff(first, append=len(cells)).astype(np.int32)
    cells = cells[first]
    starts = np.searchsorted(cells, np.arange(len(texts) + 1) * width)
    return starts.astype(np.int32), (cells % width).astype(np.int32), counts, terms


def _one(values: pa.Array) -> pa.Array:
    """An array whose one element is the list of all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, a fraction of the size of an array column."""
    return pa.compress(np.ascontiguousarray(numbers), "zstd", asbytes=True)


def unpack(packed: pa.Scalar, n: int, kind: type = np.int32) -> np.ndarray:
    """``n`` numbers from :func:`pack`."""
    return np.frombuffer(pa.decompress(packed.as_buffer(), n * np.dtype(kind).itemsize, "zstd"), kind)


def _shards_of(texts: DataFrame) -> DataFrame:
    """A stored table of shards whose columns are numbered within each (``row`` and ``text`` to ``docs``)."""
    types = {"docs": T.ArrayType(texts.schema["row"].dataType), "starts": T.BinaryType(), "places": T.BinaryType(), "counts": T.BinaryType(), "terms": T.ArrayType(T.StringType())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                *cells, terms = counted_terms(batch["text"])
                yield pa.RecordBatch.from_arrays([_one(batch["row"]), *(pa.array([pack(c)]) for c in cells), _one(terms)], names=list(types))
                pa.default_memory_pool().release_unused()

    shards = texts.mapInArrow(count, T.StructType([T.StructField(n, t) for n, t in types.items()]))
    return stored(shards.select("*", F.size("terms").alias("width"), F.monotonically_increasing_id().alias("shard")), "term_shards")


def _numbered(shards: DataFrame) -> DataFrame:
    """For each shard the ``numbers`` in the whole table of the terms at its ``at`` places."""
    parts = max(PARTS, (shards.agg(F.sum("width")).first()[0] or 0) // PART_ROWS)
    terms = shards.select("shard", F.posexplode("terms").alias("place", "term"))
    terms = terms.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
    # Each part counts its terms in order; parts take turns in the numbers.
    nth = F.dense_rank().over(Window.partitionBy("part").orderBy("term")) - 1
    numbers = terms.select("shard", "place", (nth * F.lit(parts) + F.col("part")).alias("number"))
    return numbers.groupBy("shard").agg(F.collect_list("place").alias("at"), F.collect_list("number").alias("numbers"))


def term_matrix(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The matrix of ``docs``, one row per shard: ``docs``, ``starts``, ``columns``, ``counts`` and ``sizes``.

    ``docs`` has the other columns of the shard's documents.  Document ``i`` has the cells
    ``starts[i]`` up to ``starts[i + 1]``; a cell is a term's number and how often the document
    has it.  Equal terms have the same number in all shards.  These three are packed and read by
    :func:`cells`.  ``sizes`` has each row's sum and number of nonzero cells.  NULL and empty texts have no cells, repeated rows are rows of their own, and
    an empty table has no shards.
    """
    # The constant stands in for the columns of tables that have none but the text.
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    shards = _shards_of(docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(text_col).alias("text")))
    joined = shards.drop("terms").join(_numbered(shards), "shard", "left")
    types = {"docs": shards.schema["docs"].dataType, "starts": T.BinaryType(), "columns": T.BinaryType(), "counts": T.BinaryType(), "sizes": SIZES}

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                numbers = np.zeros(one["width"][0].as_py(), np.int64)
                numbers[one["at"].flatten().to_numpy()] = one["numbers"].flatten().to_numpy()
                starts = unpack(one["starts"][0], len(one["docs"][0]) + 1)
                columns = numbers[unpack(one["places"][0], starts[-1])]
                total = np.concatenate([[0], np.cumsum(unpack(one["counts"][0], starts[-1]), dtype=np.int64)])
                sizes = pa.StructArray.from_arrays([np.diff(total[starts]), np.diff(starts).astype(np.int64)], SIZES.elementType.names)
                yield pa.RecordBatch.from_arrays([one["docs"], one["starts"], pa.array([pack(columns)]), one["counts"], _one(sizes)], names=list(types))

    return joined.mapInArrow(renumber, T.StructType([T.StructField(n, t) for n, t in types.items()]))


def cells(shard: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts``, ``columns`` and ``counts`` of one row of the matrix."""
    starts = unpack(shard["starts"], len(shard["docs"]) + 1)
    return starts, unpack(shard["columns"], starts[-1], np.int64), unpack(shard["counts"], starts[-1])


def row_sizes(matrix: DataFrame) -> DataFrame:
    """Each document of the matrix with ``n_words``, its row's sum, and ``n_distinct``, its nonzero cells."""
    rows = matrix.select(F.inline(F.arrays_zip("docs", "sizes")))
    names = [n for n in rows.schema["docs"].dataType.names if n != "_"]
    return rows.select(*(F.col("docs")[n].alias(n) for n in names), "sizes.*")
