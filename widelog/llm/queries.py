"""Corpus jobs, each a function of ``(spark, tables_dir)`` over a whole table.

They run the operators of this package with production settings and reduce what these
return to ids, counts and digests, which are small to keep and easy to compare.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widelog.llm import chat, conversation_repair, filter_audit, language_id, leaks, line_rules, line_runs, mixing, page_text, quality, secret_scan, sharding, simhash
from widelog.llm.common import read_table

SHARDS = 40
#: Every fifth document, by a checksum of its id, is kept from the language model to measure it.
FOLDS = 5


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", taken, "copies", "source")


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials or random strings."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratio = secret_scan.fit_string_models(secret_scan.labelled_strings(docs))
    found = docs.select("doc_id", secret_scan.secrets(ratio, F.col("text")).alias("spans"))
    kinds = F.array(*(F.lit(k) for k in secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text."""
    rows = chat.format_conversations(chat.turns_as_replies(turns))
    rows = rows.select(F.col("conv").alias("conv_id"), chat.read_turns(F.col("formatted")).alias("turns"), chat.learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document among 40 shards of near-equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    # The checksum goes along instead of the text.
    keyed = sharding.shard_documents(docs.withColumn("text_crc32", crc), SHARDS)
    return keyed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that describe each document and whether it is worth keeping after line cleaning."""
    docs = line_rules.measured(line_rules.clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return docs.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "lost")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", page_text.page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, verbatim or with other numbers, names or units."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return leaks.find_leaks(docs, read_table(spark, tables_dir, "benchmark")).drop("text")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by a model trained on four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    net = language_id.fit_language_model(docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language_id.predicted(net, F.col("text")).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 50 words or more that an earlier one has too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_runs.without_repeated_lines(docs).select("doc_id", "n_deleted", "text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


#: Every fourth document, by a checksum of its id, is kept from the quality model.
QUALITY_FOLDS, QUALITY_FOLD = 4, 2
#: Documents of a lower score are not worth keeping.
GOOD = 0.7


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is by its nearest labelled neighbours, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % QUALITY_FOLDS == QUALITY_FOLD, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").filter(~out("doc_id"))
    model = quality.fit_quality_model(quality.labelled_sample(docs, labels))
    rows = docs.select("doc_id", out("doc_id").alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


AUDIT = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
#: Speakers that may follow each other, by first letters.
IN_TURN = {"su", "ua", "au"}


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation of a stream in which each one's rows follow each other."""
    names = [field.split()[0] for field in AUDIT.split(", ")]
    at = audit = turns = said = digest = None

    def closed() -> tuple:
        spread = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        faults = (audit[k] for k in ("blank", "duplicate", "truncated", "illegal", "cost"))
        return at, spread, *faults, audit["edits"].getvalue(), digest.hexdigest()

    for batch in batches:
        done = []
        for conv, turn, role, text, was, fault, edit in zip(*(batch[c] for c in ("conv_id", "turn", "role", "text", "said", "fault", "edit"))):
            if audit is None or conv != at:
                if audit is not None:
                    done.append(closed())
                at, turns, said, digest = conv, None, None, hashlib.sha256()
                audit = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "kept"), 0) | {"edits": io.StringIO()}
            if edit != "I":
                if turn is not None and (turns is None or int(turn) != turns[1]):
                    turns = (turns[0], int(turn), turns[2] + 1) if turns else (int(turn), int(turn), 1)
                if fault:
                    audit[fault] += 1
                audit["illegal"] += said is not None and said + was[:1] not in IN_TURN
                said = was[:1]
            audit["edits"].write(edit)
            audit["cost"] += conversation_repair.COSTS[edit] + (conversation_repair.CUT if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                digest.update(f"{chr(10) if audit['kept'] else ''}{role}:{text}".encode("utf-8", "replace"))
                audit["kept"] += 1
        yield pd.DataFrame(done, columns=names)
    if audit is not None:
        yield pd.DataFrame([closed()], columns=names)


def audited_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits that mend it, and a digest of the result."""
    fixed = conversation_repair.repair_conversations(turns)
    rows = fixed.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")}).mapInPandas(_audits, AUDIT)
    return rows.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes, for every order in which they can be applied."""
    failed = filter_audit.failed_filters(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return filter_audit.audit_filters(failed, read_table(spark, tables_dir, "labels"))
