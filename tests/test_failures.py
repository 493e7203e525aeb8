"""Failures of models, parsers and replies stay values of their own row."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from docsift.functions.text import decode_reply
from docsift.operators.containment import containing_documents
from docsift.operators.knn import block_top_k


@pytest.mark.parametrize("body,answer,error", [
    ('{"predictions":["x"]}', "x", None),
    (' {"predictions":["x"]} \n', "x", None),
    ('{"predictions":["x"]} trailing', None, "invalid_json"),
    ('{"predictions":["x"]}, 1', None, "invalid_json"),
    ("", None, "invalid_json"),
])
def test_replies_must_be_json_as_a_whole(spark, body, answer, error):
    row = spark.createDataFrame([(body,)], "body string")
    found = row.select(*decode_reply(F.col("body"), F.lit(None).cast("string"))).first()
    assert tuple(found) == (answer, error)


def test_near_vectors_of_great_length_keep_their_order(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=16)
    base *= 8e5 / np.linalg.norm(base)
    vectors = [(i, (base + rng.normal(size=16) * 1e-3).tolist()) for i in range(60)]
    table = spark.createDataFrame(vectors, "id long, v array<double>").withColumn("k", F.lit(1))
    hits = block_top_k(table.withColumnRenamed("id", "q"), table, 4, query_id="q", query_vec="v", cand_ids=["id"], cand_vec="v", keys=["k"])
    got = {}
    for r in hits.collect():
        got.setdefault(r["q"], set()).add(r["id"])
    data = np.array([v for _, v in vectors])
    for i in range(60):
        far = ((data - data[i]) ** 2).sum(1)
        assert got[i] == set(np.argsort(far, kind="stable")[:4].tolist())


def test_short_passages_inside_longer_words(spark):
    passages = spark.createDataFrame([(1, "cat"), (2, "big cat"), (3, "dog")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "concatenate"), (2, "a big cats home"), (3, "a cat"), (4, None)], "doc_id long, text string")
    assert {tuple(r) for r in containing_documents(passages, docs).collect()} == {(1, 1), (1, 2), (1, 3), (2, 2)}
