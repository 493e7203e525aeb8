"""Answers taken over from earlier questions, against a comparison of all pairs."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsift.functions.embedding import HashEmbedder, hash_embedder
from docsift.operators.ordering import last_within
from docsift.operators.reuse import reuse_answers

T0 = dt.datetime(2024, 5, 1)
QUESTION = "query_id long, session_id string, asked_at timestamp, query string"
REPLY = "reply_id long, query_id long, attempt int, error_class string, body string, latency_ms int, replied_at timestamp"


def expected(questions, answers, dim, max_distance):
    """``questions``: id -> (asked_at, text); ``answers``: id -> (replied_at, answer)."""
    valid = {q: (at, text) for q, (at, text) in questions.items() if text and text.strip()}
    vectors = dict(zip(valid, HashEmbedder(dim)([t for _, t in valid.values()])))
    donors = [q for q in valid if q in answers and vectors[q] is not None]
    matrix = np.array([vectors[d].astype(float) for d in donors]).reshape(len(donors), dim)
    out = {}
    for q, (asked, _) in valid.items():
        out[q] = (None, None, None)
        if vectors[q] is None or not donors:
            continue
        far = np.round(((matrix - vectors[q].astype(float)) ** 2).sum(1), 9)
        options = [(far[i], -answers[d][0].timestamp(), d) for i, d in enumerate(donors)
                   if far[i] <= max_distance and d != q and answers[d][0] < asked]
        if options:
            distance, _, donor = min(options)
            out[q] = (donor, float(distance), answers[donor][1])
    return out


@pytest.mark.parametrize("seed,words,cells", [(1, 2, 4), (2, 6, 16), (3, 12, 1)])
def test_nearest_earlier_answer(spark, seed, words, cells):
    # Made-up questions of few words and few moments, so that texts, times and distances tie; some replies are dated before their question.
    rng = random.Random(seed)
    vocabulary = ["pump", "filter", "door", "seal", "drum", "hose"]
    texts = ["  ", None, "?!", *(" ".join(rng.choices(vocabulary, k=rng.randint(1, words))) for _ in range(60))]
    questions = {i: (T0 + dt.timedelta(hours=rng.randint(0, 40)), rng.choice(texts)) for i in range(400)}
    answers = {i: (T0 + dt.timedelta(hours=rng.randint(0, 40)), rng.choice(["", f"answer {i}"])) for i in questions if rng.random() < 0.5}
    rows = [(i, "s", at, text) for i, (at, text) in questions.items()]
    replies = [(i, i, 1, None, json.dumps({"predictions": [a]}), 5, at) for i, (at, a) in answers.items()]
    found = reuse_answers(spark.createDataFrame(rows + rows[:20], QUESTION), spark.createDataFrame(replies, REPLY), hash_embedder(8), 0.3, cells)
    got = {r.query_id: (r.donor_id, r.distance, r.answer) for r in found.collect()}
    want = expected(questions, answers, 8, 0.3)
    assert sum(v[0] is not None for v in want.values()) > 100
    assert got == want


def test_nothing_answered_yet(spark):
    questions = spark.createDataFrame([(1, "s", T0, "pump"), (2, "s", T0, "")], QUESTION)
    assert [tuple(r) for r in reuse_answers(questions, spark.createDataFrame([], REPLY)).collect()] == [(1, None, None, None)]


def test_last_value_crosses_partitions(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.8 else f"g{rng.randint(0, 5)}", i, i if rng.random() < 0.1 else None) for i in range(500)]
    table = spark.createDataFrame(rows, "g string, at long, v long")
    found = {r["at"]: r["last_v"] for r in last_within(table.orderBy(F.rand(1)), "g", ["at"], "v", partitions=7).collect()}
    latest = {}
    for group, at, value in rows:
        latest[group] = value if value is not None else latest.get(group)
        assert found[at] == latest[group]
