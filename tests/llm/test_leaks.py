from helpers_llm import DOC_SCHEMA, documents
from pyspark.sql import functions as F

from widelog.llm.leaks import find_leaks, without_leaks

ITEM = "A train leaves at 9 with Anna on board. It runs 60 km before Anna gets off. How far has the train that left at 9 gone when it stops?"
OTHER = "Which of the following rivers is the longest one that flows through at least three different countries?"
PROSE = "The market was full of people that morning, and nobody looked at the sky for long. "


def found(spark, texts, items):
    bench = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in find_leaks(documents(spark, list(enumerate(texts))), bench).collect()}


def test_verbatim_and_changed_questions_are_found(spark):
    changed = ITEM.replace("9", "7").replace("Anna", "Omar").replace("60 km", "80 miles")
    muddled = ITEM.replace("at 9 with Anna", "at 7 with Omar")
    texts = [PROSE + ITEM + " " + PROSE, PROSE * 3 + changed, PROSE * 5, muddled, "word and " + OTHER.lower(), OTHER[:30]]
    assert found(spark, texts, [(1, ITEM), (2, OTHER)]) == {(0, 1): 0, (1, 1): 6, (4, 2): 0}


def test_odd_rows(spark):
    items = [(1, ITEM), (1, ITEM), (None, OTHER), (3, None), (4, ""), (5, "too short"), (6, "1 2 3 4 5 6 7 8 9")]
    texts = [None, "", ITEM, ITEM, PROSE * 4000 + OTHER, "1 2 3 4 5 6 7 8 9"]
    assert found(spark, texts, items) == {(2, 1): 0, (3, 1): 0, (4, None): 0}
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, list(enumerate(texts))).withColumn("key", F.lit("mine"))
    kept = without_leaks(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]
    assert find_leaks(docs, bench.limit(0)).count() == 0
    assert find_leaks(spark.createDataFrame([], DOC_SCHEMA), bench).count() == 0


def test_edited_passages_are_found(spark):
    said = [f"{a}{b}" for a in ("lo", "mi", "ren", "tu") for b in "abcdefghij"]  # made-up words
    one = [*said[:20], "more", *said[20:]]
    two = [*said[:13], "more", *said[13:27], "again", *said[27:]]
    less = [*said[:20], *said[21:]]
    apart = PROSE.join(" ".join(said[i : i + 10]) + ". " for i in (0, 10, 20, 30))
    texts = [PROSE + " ".join(t) + " " + PROSE for t in (one, two, less)] + [PROSE * 9 + apart]
    assert found(spark, texts, [(1, " ".join(said))]) == {(0, 1): 0, (1, 1): 0, (2, 1): 0}


def test_names_of_one_and_more_words(spark):
    longer = ITEM.replace("Anna", "Omar Ben Said")
    assert found(spark, [longer], [(1, ITEM)]) == {(0, 1): 2}


def test_names_that_begin_sentences(spark):
    item = "Ann has 3 pens. Bob has 5 pens. Cat has 7 pens. How many pens do they have?"
    changed = item.replace("Ann", "Omar").replace("Bob", "Liz").replace("Cat", "Jo")
    # The first name stands in no window of three literal words, so two changes are counted.
    assert found(spark, [PROSE + changed, PROSE + item.lower(), PROSE * 3], [(1, item)]) == {(0, 1): 2, (1, 1): 0}


def test_equal_values_may_part(spark):
    item = "A bag holds 3 red and 3 blue marbles. How many marbles does the bag hold in all?"
    texts = [item.replace("3 red", "4 red").replace("3 blue", "7 blue"), item.replace("3 blue", "5 blue")]
    assert found(spark, texts, [(1, item)]) == {(0, 1): 2, (1, 1): 1}
