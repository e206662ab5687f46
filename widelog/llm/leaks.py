"""Benchmark decontamination by templates: catches questions whose numbers or names were changed.

Texts are reduced to templates in which numbers, names and units are typed placeholders.
Windows of template words are hash-joined with those of the benchmark.  Matches near each
other in a document add up, so that words put in or left out do not hide an item.  Where
enough windows match, the slots are compared: a changed question replaces most values by the
same other value throughout, while a chance match does not.

A capitalised word that begins a sentence may be a name or not.  Items with such words have
two templates, one for each reading, and are found by either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelog.llm.common import counted, let, packed, stored, text_key, unpacked, words

NUMBER, NAME, UNIT = "#", "@", "~"
#: While texts are cleaned, these mark names, mark other capitalised words and join the words of
#: one name; private-use characters that no text needs.
MARK, FIRST, JOIN = "", "", ""
#: Units of measure that count as such after a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs oz ton tons ml l liter liters litre litres "
    "s sec seconds min minutes h hour hours day days week weeks month months year years percent dollars euros pounds cents"
).split()
#: A capitalised word within a sentence.
#: What stands before it is looked at last, as few letters are capital.
NAME_WORD = r"\p{Lu}(?<=[^\x20\x09-\x0D.!?:;…\"“”»)\]]\x20\p{Lu})[\p{L}\p{M}'’-]*"
#: Windows of so many template words, of which so many at least must not be placeholders.
WINDOW, LITERALS = 5, 3
#: Matches of an item belong together if what was put in between them is at most this share of its words.
SPREAD = 0.5


def cleaned(text: Column) -> Column:
    """The text in lower case without punctuation, its names marked and each of them one word."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), NAME_WORD, MARK + "$0")
    bare = F.regexp_replace(marked, rf"[^\p{{L}}\p{{M}}\p{{N}}{MARK}\x20\x09-\x0D]+", "")
    firsts = F.regexp_replace(bare, r"\p{Lu}(?<!\S\p{Lu})", FIRST + "$0")
    return F.lower(F.regexp_replace(firsts, rf"([{MARK}{FIRST}]\S*)\x20(?={MARK})", "$1" + JOIN))


def templates(clean: Column) -> tuple[Column, Column]:
    """Cleaned text with placeholders, word for word: words that begin a sentence as they are, and as names."""
    numbers = F.regexp_replace(clean, r"\p{N}(?<!\S\p{N})\S*", NUMBER)
    names = F.regexp_replace(numbers, rf"{MARK}\S*", NAME)
    typed = F.regexp_replace(names, rf"{NUMBER}\x20(?:{'|'.join(UNITS)})(?!\S)", f"{NUMBER} {UNIT}")
    return F.replace(typed, F.lit(FIRST), F.lit("")), F.regexp_replace(typed, rf"{FIRST}\S*", NAME)


def _said(clean: Column) -> Column:
    """The words of cleaned text without marks."""
    return words(F.translate(clean, MARK + FIRST, ""))


def _windows(tokens: Column) -> Column:
    """A hash of each full window of template words."""
    hashes = F.transform(tokens, lambda t, i: F.xxhash64(t, *(F.get(tokens, i + k) for k in range(1, WINDOW))))
    return F.slice(hashes, 1, F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0)))


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct items with cleaned words and template words, a row for each template (``form``)."""
    rows = benchmark.select(F.col(id_col).alias("item_id"), cleaned(F.col(text_col)).alias("clean")).distinct()
    rows = rows.select("item_id", "clean", F.explode(F.array_distinct(F.array(*templates(F.col("clean"))))).alias("form"))
    return rows.select(
        "item_id", F.xxhash64("item_id", "clean").alias("item"), F.xxhash64("item_id", "clean", "form").alias("form"),
        _said(F.col("clean")).alias("said"), words(F.col("form")).alias("slots"),
    )


def _alignments(hits: DataFrame, totals: DataFrame, min_share: float) -> DataFrame:
    """Where enough windows of a form match close together: ``shifts`` has for each window how far on it
    stands in the document, NULL if it does not, and ``shift`` is that of most windows."""
    enough = hits.select("key", "form", "at").distinct().groupBy("key", "form").agg(F.count("*").alias("n")).join(counted(totals), "form")
    enough = stored(enough.filter(F.col("n") >= min_share * F.col("windows")).drop("n"), "leak_candidates")
    rows = hits.join(enough, ["key", "form"]).groupBy("key", "form", "length", "windows", "shift").agg(F.collect_list("at").alias("ats"))
    # Range frames take whole numbers, so shifts are counted in thousandths of the item's length.
    place = F.floor(F.col("shift") * 1000 / F.col("length"))
    near = Window.partitionBy("key", "form").orderBy(place).rangeBetween(0, int(1000 * SPREAD))
    rows = rows.withColumn("near", F.collect_list(F.struct((-F.size("ats")).alias("few"), "shift", "ats")).over(near))
    # A window that matches in several places counts where most others do.
    at_best = lambda near: F.transform(F.sequence(F.lit(0), F.col("length") - WINDOW), lambda at: F.get(F.filter(near, lambda m: F.array_contains(m["ats"], at)), F.lit(0))["shift"])
    shifts = let(F.array_sort("near"), at_best)
    share = F.size(F.filter("shifts", lambda s: s.isNotNull())) / F.col("windows")
    rows = rows.select("key", "form", "windows", F.array_min("near")["shift"].alias("shift"), shifts.alias("shifts")).withColumn("share", share)
    best = rows.groupBy("key", "form", "shift").agg(F.max(F.struct("share", "shifts")).alias("best"))
    return best.select("key", "form", "shift", "best.*").filter(F.col("share") >= min_share)


def _steady(values: Column) -> Column:
    """Whether the slots ``values``, structs of an item's value ``a`` and the document's ``b``, look like a copy.

    Only values that an item has several times can tell.  One of them may be replaced by
    different values, as independent numbers can be equal by chance; where more are, most of
    their slots must still have the usual replacement.
    """
    def usual(a: Column) -> Column:
        """How many slots value ``a`` has, and how many of these the most common replacement."""
        replaced = F.transform(F.filter(values, lambda v: v["a"] == a), lambda v: v["b"])
        most = lambda bs: F.array_max(F.transform(bs, lambda b: F.size(F.filter(bs, lambda c: c == b))))
        return let(replaced, lambda bs: F.struct(F.size(bs).alias("n"), most(bs).alias("most")))

    total = lambda counts, name: F.aggregate(counts, F.lit(0), lambda s, c: s + c[name])
    repeated = F.filter(F.transform(F.array_distinct(F.transform(values, lambda v: v["a"])), usual), lambda c: c["n"] > 1)
    return let(repeated, lambda r: (F.size(F.filter(r, lambda c: c["most"] < c["n"])) <= 1) | (2 * total(r, "most") > total(r, "n")))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs`` and benchmark item found in it: the row's columns with
    ``item_id``, ``share`` and ``changed``.

    An item counts as found where at least ``min_share`` of its windows match close together
    and most slot values of the item map to one value in the document.
    ``changed`` is the number of slots in these windows whose value differs; 0 for a verbatim leak.

    NULL and empty texts match nothing, nor do items of fewer than five words or without a
    window of three literal words.  Equal documents are all reported; equal items count
    once per id.  Either table may be empty.  Added columns replace those of the same name.
    """
    items = stored(_items(benchmark, item_col, item_text_col), "leak_items")
    placeholder = lambda t: t.isin(NUMBER, NAME, UNIT)
    literal = F.size(F.filter(F.slice("slots", F.col("at") + 1, WINDOW), lambda t: ~placeholder(t))) >= LITERALS
    probes = items.select("form", "slots", F.posexplode(_windows(F.col("slots"))).alias("at", "h")).filter(literal)
    probes = stored(probes.select("form", "at", "h", F.size("slots").alias("length")), "leak_probes")
    totals = probes.groupBy("form", "length").agg(F.count("*").alias("windows"))

    plain, named = templates(F.col("clean"))
    tokens = docs.select(text_key(F.col(text_col)).alias("key"), cleaned(F.col(text_col)).alias("clean")).select("key", words(plain).alias("plain"), words(named).alias("named"))
    tokens = tokens.select("*", F.greatest(F.size("plain") - (WINDOW - 1), F.lit(0)).alias("n"))
    both = tokens.select("key", "n", F.posexplode(F.concat(_windows(F.col("plain")), _windows(F.col("named")))).alias("pos", "h"))
    hits = both.join(counted(probes.drop("length")), "h").select("key", "form", "at", (F.col("pos") % F.col("n") - F.col("at")).alias("shift")).distinct()
    found = stored(_alignments(stored(hits, "leak_hits"), totals, min_share), "leak_alignments")

    # From here on only documents with an alignment are handled.
    keys = counted(stored(found.select("key").distinct(), "leaking_texts"))
    held = stored(packed(docs, key=text_key(F.col(text_col)), text=F.col(text_col)).join(keys, "key", "left_semi"), "leaking_documents")
    rows = held.groupBy("key").agg(F.first("text").alias("text")).join(found, "key").join(items, "form")
    # A slot is compared where a window over it matches.
    over = lambda i: F.coalesce(*(F.when(i >= k, F.get("shifts", F.greatest(i - k, F.lit(0)))) for k in range(WINDOW)))
    slot = lambda said: lambda t, i: F.when(placeholder(t) & over(i).isNotNull(), F.struct(F.get("said", i).alias("a"), F.get(said, i + over(i)).alias("b")))
    values = let(_said(cleaned(F.col("text"))), lambda said: F.filter(F.transform("slots", slot(said)), lambda v: v.isNotNull()))
    rows = stored(rows.select("key", "item", "item_id", "share", "shift", values.alias("values")), "leak_values")
    changed = F.size(F.filter("values", lambda v: ~v["a"].eqNullSafe(v["b"])))
    best = rows.filter(_steady(F.col("values"))).withColumn("changed", changed)
    # Of several alignments of one item in one document, the closest is reported.
    order = F.struct(F.col("share"), (-F.col("changed")).alias("same"), -F.col("shift"))
    per_item = stored(best.groupBy("key", "item").agg(F.max(order).alias("best"), F.first("item_id").alias("item_id")), "leak_verdicts")
    out = held.select("row", "key").join(per_item, "key")
    return unpacked(out, item_id=F.col("item_id"), share=F.col("best")["share"], changed=-F.col("best")["same"])


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    leaked = find_leaks(docs.select(text_col), benchmark, text_col=text_col, **options)
    keys = stored(leaked.select(text_key(F.col(text_col)).alias("key")).distinct(), "leaked_texts")
    return unpacked(packed(docs, key=text_key(F.col(text_col))).join(counted(keys), "key", "left_anti"))
