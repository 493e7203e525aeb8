"""Held-out accuracy of the trained models on texts made up for the test."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from docsift.llm import language_id, toxicity

SYLLABLES = {"en": "th he in er an re on at", "de": "en er ch ei ie un ge sch", "fr": "es le ou ai eu que re on", "es": "de os la ar ci ue ado ra"}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(-1, None, None), (-2, "", "en"), (-3, "123 !!", "de"), (-4, "x", None)]
    for i in range(900):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(12, 80))]
        if i % 7 == 0:
            # Made-up insults: an English one or a word that only toxic texts have.
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "idiot" if i % 2 else "qaplo" + rng.choice(["na", "ni"]))
        rows.append((i, " ".join(words), lang if i % 10 else None))
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int").repartition(4).cache()


def test_language(spark, docs):
    got = language_id.fit(docs).apply(docs).withColumnRenamed("lang", "guess").join(docs.drop("score"), F.col("id") == F.col("doc_id")).collect()
    known = [r for r in got if r.id >= 0 and r.lang and zlib.crc32(str(r.id).encode()) % 3 == 1]
    assert sum(r.guess == r.lang for r in known) > 0.97 * len(known)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.id for r in got if r.guess == "und"} == {-1, -2, -3}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang for r in language_id.fit(unlabelled).apply(docs).collect()} == {"und"}
    assert language_id.fit(docs.where("false")).apply(docs.where("false")).count() == 0


def test_toxicity(spark, docs):
    labels = docs.where("doc_id >= 0").selectExpr("doc_id", "1 as quality", "if(doc_id % 7 = 0, 1, 0) as toxic", "'x' as text")
    model = toxicity.fit(docs, labels)
    got = model.score(docs).where(~toxicity.train_row("id")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    wrong = [r.id for r in got if (r.score >= toxicity.THRESHOLD) != (r.id >= 0 and r.id % 7 == 0)]
    assert len(wrong) <= 0.03 * len(got)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert {-1, -2, -3, -4} <= kept
    assert toxicity.fit(docs, labels.where("false")).score(docs).agg(F.max("score")).first()[0] == 0
    assert model.score(docs.where("false")).count() == 0
