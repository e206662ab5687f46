"""Line-first cleaning: rules judge each line, failing lines go, and documents that lose too much go.

Web text mixes prose with menus, notices and junk, often in one document.  Judging lines
first keeps the prose of a mixed document and shows how much of it there was: a document
that is mostly menu or junk loses most of its words and is rejected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelog.llm.common import GAP, WORD, let, packed, unpacked, word_count, words

SYMBOLS = r"[#*$%&|<>]"
#: A sentence ends somewhere in the line.
SENTENCE_END = r"[.!?…。！？؟।:;][\"'”’»)\]]*(?:[\x20\x09-\x0D]|$)"
#: Marks doubled for effect, as in "BUY NOW!!".
SHOUTED_MARKS = r"[!?]{2,}"
#: Marks that part the entries of a menu or a trail of links.
LINK_MARKS = r"[|»›•·→]|(?:^|\x20)[/>](?:\x20|$)"
#: Notices that sites and licences add to any text.
NOTICES = (
    r"(?i)\b(?:all rights reserved|(?:re)?licen[sc]ed under|released under the|terms of (?:use|service)|privacy policy"
    r"|cookies?|javascript|subscribe|newsletter|sign (?:in|up)|log ?in|click here|read more|lorem ipsum)\b"
)


def _per_word(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern)) / F.greatest(word_count(line), F.lit(1))


def line_fails(line: Column) -> Column:
    """Whether a line breaks a punctuation, navigation or boilerplate rule.

    Punctuation: no sentence ends in it, or more than one word in five carries doubled
    marks or a symbol.  Navigation: more than one word in ten is a link mark.  Boilerplate:
    it holds a notice and has at most 30 words, so prose that mentions one stays.
    """
    punctuation = ~F.rlike(line, F.lit(SENTENCE_END)) | (_per_word(line, SHOUTED_MARKS) > 0.2) | (_per_word(line, SYMBOLS + "+") > 0.2)
    navigation = _per_word(line, LINK_MARKS) > 0.1
    boilerplate = (word_count(line) <= 30) & F.rlike(line, F.lit(NOTICES))
    return punctuation | navigation | boilerplate


def repeated_words(tokens: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more in ``tokens``.

    Windows are compared by 64-bit hashes.  Sorting them brings equal ones together; a
    window that starts ``d`` words before the next repeated one adds ``min(3, d)`` words.
    """

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(F.transform(s, lambda x, i: F.when((x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"])), lambda i: i.isNotNull())
            return F.sort_array(twice)

        steps = let(let(ranked, starts), lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    hashes = F.transform(tokens, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
    count = let(F.slice(hashes, 1, F.greatest(F.size(tokens) - 2, F.lit(0))), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return count.cast("long")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with counts that describe its whole text.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: symbol characters;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words
    in three-word windows found twice or more.  A NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = packed(docs, text=text, tokens=words(text))
    return unpacked(
        rows,
        n_words=F.size("tokens").cast("long"),
        word_chars=F.length(F.regexp_replace("text", GAP, "")).cast("long"),
        n_symbols=F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
        n_dup_lines=let(_lines_with_words(F.col("text")), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        n_repeat_words=repeated_words(F.col("tokens")),
    )


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))


def clean_lines(docs: DataFrame, max_loss: float = 0.5, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``clean_text``, ``lost`` and ``kept``.

    ``clean_text`` joins the lines that pass every rule; ``lost`` is the share of words
    removed with the others; ``kept`` is false where that share exceeds ``max_loss`` or no
    word is left.  Lines without words neither pass nor count.

    NULL and empty texts have an empty ``clean_text``, lose nothing and are not kept.
    Repeated rows are judged alike.  Added columns replace input columns of the same name.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    good = F.array_join(F.filter(_lines_with_words(text), lambda line: ~line_fails(line)), "\n")
    rows = packed(docs, before=word_count(text), clean=good)
    rows = rows.withColumn("after", word_count(F.col("clean")))
    lost = F.when(F.col("before") > 0, 1 - F.col("after") / F.col("before")).otherwise(0.0)
    return unpacked(rows, clean_text=F.col("clean"), lost=lost, kept=(F.col("after") > 0) & (lost <= max_loss))
