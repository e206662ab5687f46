"""How quality filters interact: what each removes alone, after others, and on average over all orders.

The numbers of words and of different words come from the sparse document-term matrix.  Each
document is then one set of failed filters, so that all orders of the filters can be told from
at most 32 counts for each part of the corpus.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelog.llm.common import counted, stored, text_key
from widelog.llm.term_matrix import row_sizes, term_matrix

#: A: few words.  B: few different words.  C: many capitals.  D: a junk symbol.  E: a copy.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, JUNK = 100, 80, 10, "[#$%&*|]"


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Each document's ``id``, ``part`` and the filters it ``failed``, one bit each from ``A`` on.

    A document fails E if another one of a smaller id has the same text.  NULL texts count as
    empty, NULL parts as ``''``.  NULL ids come after all others.  Repeated rows are rows of
    their own, of which none is a copy of the other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.length(text)
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        capitals.alias("c"), F.rlike(text, F.lit(JUNK)).alias("d"), text_key(text).alias("key"), text.alias("text"),
    )
    sizes = stored(row_sizes(term_matrix(rows)), "document_sizes")
    # Copies of one text are reduced to their smallest id where they are read.
    first = sizes.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    marked = sizes.join(counted(stored(first, "first_copies")), "key", "left")
    few, same = F.col("n_words") < LEAST_WORDS, 100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words")
    copy = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first")))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate((few, same, F.col("c"), F.col("d"), copy))]
    return marked.select("id", "part", sum(bits[1:], bits[0]).alias("failed"))


def _steps() -> Column:
    """All orders of the filters with their steps: the filter's bit and those of the filters before it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[i] for i in order)
        steps += [{"filter_order": name, "step": n + 1, "bit": 1 << f, "before": sum(1 << i for i in order[:n])} for n, f in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")


def audit_filters(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step, what the filter of the step does.

    ``failed`` is from :func:`failed_filters`; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``, of which repeated rows count as one with the larger values.  Documents without
    a label are neither good nor toxic.  An empty table gives no parts.

    ``kept`` documents pass this step, ``removed`` ones fail here, ``redundant`` ones fail but
    went earlier, ``unique_fails`` fail this filter only.  ``shapley`` is what the filter
    removes, summed over all orders.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    rows = failed.join(marks, "id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    rows = rows.select("*", F.inline(_steps()))
    hit = lambda bits: F.col("failed").bitwiseAND(F.col(bits)) != 0
    total = lambda n, when: F.sum(F.when(when, n).otherwise(0)).cast("long")
    removed = hit("bit") & ~hit("before")
    # Of a document's failed filters each comes first in equally many orders.
    orders = (factorial(len(FILTERS)) / F.greatest(F.bit_count("failed"), F.lit(1))).cast("long")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), ~hit("bit") & ~hit("before")).alias("kept"), total(F.col("n"), removed).alias("removed"),
        total(F.col("n"), hit("bit") & hit("before")).alias("redundant"), total(F.col("n"), F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(F.col("good"), removed).alias("good_lost"), total(F.col("toxic"), removed).alias("toxic_lost"),
        total(F.col("n") * orders, hit("bit")).alias("shapley"),
    )
