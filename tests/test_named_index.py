"""Indexes by name, failures inside an embedding batch, and recall of the indexed answers."""

import time
from collections import Counter

import numpy as np
import pytest

from docsift.functions.embedding import hash_embedder
from docsift.plans import answering

QUESTIONS = [(1, "pump filter"), (2, ""), (3, "door seal leaks"), (4, "?!"), (5, "pump filter"), (5, "pump filter")]


def test_long_chunks_fail_alone(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.id: r.text for r in spark.read.parquet(f"{folder}/chunk_store.parquet").collect()}
    found = {r.id: r for r in answering.embed_error_capture(spark, folder).collect()}
    assert set(found) == set(texts)
    embed = hash_embedder()()
    for i, text in texts.items():
        assert found[i].error == ("ValueError" if len(text) > 700 else None)
        vector = None if len(text) > 700 else embed([text])[0]
        assert found[i].embedding == (None if vector is None else vector.tolist())


def test_indexed_answers_find_the_right_chunks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.query_id: r.context for r in answering.answer_questions(spark, folder).collect() if r.context}
    indexed = {r.query_id: r.context for r in answering.answer_questions_indexed(spark, folder).collect() if r.context}
    shares = []
    for query_id, context in exact.items():
        want = Counter(context.split("\n\n"))
        shares.append((want & Counter(indexed.get(query_id, "").split("\n\n"))).total() / want.total())
    assert sum(shares) / len(shares) >= 0.9
