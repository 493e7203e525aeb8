"""Joins of the few hits of a benchmark with a large document table."""

import random

import pytest

from docsift.operators.containment import containing_documents
from docsift.plans.answering import benchmark_prompts


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents, larger than what Spark may broadcast here, and one passage."""
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghij ", k=5000)) for _ in range(100)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[7][1000:1300])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_are_not_shuffled_to_check_passages(spark, folder):
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = containing_documents(items, docs)
    assert "SortMergeJoin [doc_id" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [(1, 7)]


def test_chunks_are_not_shuffled_to_add_their_texts(spark, folder):
    prompts = benchmark_prompts(spark, folder)
    assert "SortMergeJoin [doc_id" not in _plan(prompts)
    assert prompts.first()["context"]
