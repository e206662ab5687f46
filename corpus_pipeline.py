"""From raw documents to training shards: one language, one copy, no benchmark, mixed, sharded.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on; every
stage but the last returns the columns of ``docs``.  Stages meet as Parquet tables in the shared
folder, so a lost executor costs at most a part of one stage.  NULL values, empty texts, repeated rows
and empty tables are handled as the stages' operators state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog.llm import language_id, leaks, mixing, sharding, simhash
from widelog.llm.common import packed, read_table, stored, unpacked

#: Below this mean probability no language prevails in a text.
MIN_LANGUAGE_SCORE = 0.4
SHARDS = 40


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts without letters and those in which no learned language prevails.

    Where no document has a language label nothing can be learned, and only texts without
    letters go.
    """
    net = language_id.fit_language_model(docs)
    rows = packed(docs, found=language_id.predicted(net, F.col("text")), letters=F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)))
    known = F.col("found.score") >= MIN_LANGUAGE_SCORE if net.languages else F.col("letters")
    return unpacked(rows.filter(known))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question, verbatim or re-parameterised."""
    return leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target shares."""
    mixed = mixing.mix_sources(packed(docs, text=F.col("text"), source=F.col("source"), doc_id=F.col("doc_id")))
    return unpacked(mixed.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds ``size``, ``shard`` and ``slot``: where each document goes in the training files."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
