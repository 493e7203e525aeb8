"""Fingerprints and the edited texts they are tried on."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from docsift.llm.fingerprints import fingerprints_with_edits, likeness, with_fingerprint


def test_edited_texts(spark):
    texts = {9: "", 8: "añb😀cde", 7: None, 6: "one two three four five six", 5: "x", 4: "one two three four five six", 3: " \n "}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string").repartition(3)
    got = {r.id: r for r in fingerprints_with_edits(docs).collect()}
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + other[:half]).encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[6].fingerprint == got[4].fingerprint and got[9].fingerprint == got[7].fingerprint
    assert fingerprints_with_edits(docs.where("false")).count() == 0
    alone = fingerprints_with_edits(docs.where("doc_id = 6")).first()
    assert alone.near_next == 1


def test_repeated_rows(spark):
    rows = [(3, "one two three four"), (2, "five six")] * 2 + [(2, "five six"), (1, "another text"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((r.id, r.edited_sha256, r.near_next == 1) for r in fingerprints_with_edits(docs).collect())
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: -(r[0] or 0))
    want = Counter()
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        want[i, hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest(), text == after] += 1
    assert got == want


def test_text_without_spaces(spark):
    rng = random.Random(8)
    first, second = ("".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(400)) for _ in range(2))
    docs = spark.createDataFrame([(2, first), (1, second)], "doc_id long, text string")
    for r in fingerprints_with_edits(docs).collect():
        assert r.near_edited > 0 == r.near_next


def test_likeness_follows_edits(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(300)}" for _ in range(900)]

    def edited(n):
        return " ".join(f"e{rng.random()}" if i in set(rng.sample(range(900), n)) else w for i, w in enumerate(base))

    blocks = [base[i : i + 6] for i in range(0, 900, 6)]
    rng.shuffle(blocks)
    repeated = " ".join(base * 2)
    others = [" ".join(base), edited(9), edited(90), " ".join(w for b in blocks for w in b), repeated, " ".join(f"z{i}" for i in range(900))]
    table = spark.createDataFrame([(i, " ".join(base), t) for i, t in enumerate(others)], "n int, a string, b string")
    marked = with_fingerprint(with_fingerprint(table, "a", "fa"), "b", "fb").select("n", likeness("fa", "fb").alias("near"))
    near = [r.near for r in marked.orderBy(F.col("n")).collect()]
    assert near[0] == 1 and near[5] == 0
    assert near[0] > near[1] > near[2]
    # Moved blocks keep most k-mers, but not their order; doubling a text changes the numbers of its k-mers.
    assert near[3] < 0.6 and near[4] < 1
