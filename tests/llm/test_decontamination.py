"""Benchmark questions planted in made-up texts."""

from __future__ import annotations

from docsift.llm.decontamination import drop_leaked, find_leaks

QUESTION = "A train leaves the old station at 9 and drives 120 km to the coast before Peter and 9 friends get off again."
ITEMS = [(1, QUESTION), (2, "What is the capital of that small island?"), (3, None), (4, " "), (5, "Anna Berta Clara Doris")]


def leaks(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = {r.doc_id for r in drop_leaked(docs, benchmark).collect()}
    found = {(r.id, r.item_id): r.exact for r in find_leaks(docs, benchmark).collect()}
    # The item of four words is reported only.
    assert kept == set(range(len(texts))) - {i for i, item in found if item != 5}
    return found


def test_leaks(spark):
    other = QUESTION.replace("9", "7").replace("120 km", "85 miles").replace("Peter", "Maria")
    # Two values in place of one make another question.
    part = "at 4 and drives 120 km to the coast before Peter and {} friends"
    texts = [
        None, "", "Nothing to see here.", f"Some words. {QUESTION} More words.", f"Intro:\n{other}", "He saw Anna Berta Clara Doris.",
        "so WHAT is the capital, of that small island", "What is the capital of that", " ".join(["the"] * 5000) + ". " + QUESTION,
        part.format(5), part.format(4), "he asked What is the capital of that small island", "Then Anna Berta Clara Boris.",
    ]
    assert leaks(spark, texts) == {(3, 1): True, (4, 1): False, (5, 5): True, (6, 2): True, (8, 1): True, (10, 1): False, (11, 2): True}


def test_free_standing_marks(spark):
    plain, french = "Tom has 5 apples and Ann has 7 pears", "Combien de pommes a Marie ? Elle en a 5 et Paul en a 7 : qui en a plus ?"
    benchmark = spark.createDataFrame([(1, plain), (2, french), (3, "?")], "item_id long, text string")
    texts = [f"* {plain}", f"Liste :\n* {french}", french.replace(" ?", "?").replace(" :", ":"), "* " + plain.replace("5", "6"), "* ?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.id, r.item_id): r.exact for r in find_leaks(docs, benchmark).collect()} == {(0, 1): True, (1, 2): True, (2, 2): True, (3, 1): False}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert find_leaks(docs.where("false"), spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0
