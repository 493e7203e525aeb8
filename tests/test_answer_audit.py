"""Citations and outdated answers on hand-made rows, keyword search and model changes against plain Python."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np

from docsift.functions.embedding import _TOKEN, HashEmbedder
from docsift.functions.text import word_tokens
from docsift.plans import answering, tables

T0 = dt.datetime(2024, 5, 1)
DAY = dt.timedelta(days=1)
REPLY = "reply_id long, query_id long, attempt int, error_class string, body string, latency_ms int, replied_at timestamp"
HIT = "query_id long, rank int, id long, text string"
CHUNK = "id long, text string, source string, ingested_at timestamp"


def replies(spark, answers):
    rows = [(i, i, 1, None, json.dumps({"predictions": [a]}), 5, T0) for i, a in answers.items()]
    return spark.createDataFrame(rows, REPLY)


def test_words_are_those_of_the_embedder(spark):
    texts = ["Clean the PUMP_filter, 3x!", "Größe ½ Ⅷ ١٢ 漢字 é İx ΑΣ", "", "?!", "𝔘nter 😀 a-b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, t string").select("i", word_tokens("t").alias("w")).collect()
    assert {r.i: r.w for r in rows} == {i: _TOKEN.findall(t.lower()) for i, t in enumerate(texts)}


def test_hybrid_retrieval(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.id: r.text for r in spark.read.parquet(f"{folder}/chunk_store.parquet").collect()}
    queries = {r.query_id: r.query for r in tables.question_guard(spark, folder).where("error is null").collect()}
    counts = {i: Counter(_TOKEN.findall(t.lower())) for i, t in texts.items()}
    holding = Counter(w for c in counts.values() for w in c)
    mean = sum(c.total() for c in counts.values()) / len(counts)
    ranks = defaultdict(dict)
    for r in tables.retrieve_top_k(spark, folder, k=50).collect():
        ranks[r.query_id][r.id] = [None, r.rank]
    want = set()
    for query_id, query in queries.items():
        words = set(_TOKEN.findall(query.lower()))
        scores = {}
        for i, c in counts.items():
            if words & c.keys():
                scores[i] = round(sum(math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * c[w]
                                      / (c[w] + 0.3 + 0.9 * c.total() / mean) for w in words & c.keys()), 9)
        for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:50], 1):
            ranks[query_id].setdefault(i, [None, None])[0] = rank
        fused = {i: round(sum(1 / (60 + r) for r in pair if r), 12) for i, pair in ranks[query_id].items()}
        for rank, i in enumerate(sorted(fused, key=lambda i: (-fused[i], i))[:4], 1):
            want.add((query_id, rank, i, *ranks[query_id][i], texts[i]))
    found = answering.hybrid_retrieval(spark, folder).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_change_of_model_over_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.id: r.text for r in spark.read.parquet(f"{folder}/chunk_store.parquet").collect()}
    queries = {r.query_id: r.query for r in tables.question_guard(spark, folder).where("error is null").collect()}
    embed = HashEmbedder(64)
    vectors = {i: v.astype(float) for i, v in zip(texts, embed(list(texts.values()))) if v is not None}
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    want = {(r.query_id, r.id): [r.rank, None] for r in tables.retrieve_top_k(spark, folder).collect()}
    for query_id, vector in zip(queries, embed(list(queries.values()))):
        if vector is not None:
            far = np.round(((matrix - vector.astype(float)) ** 2).sum(1), 9)
            for rank, i in enumerate(ids[np.lexsort([ids, far])[:4]].tolist(), 1):
                want.setdefault((query_id, i), [None, None])[1] = rank
    found = answering.embedding_model_switch(spark, folder).collect()
    assert len(found) == len(want)
    assert {(r.query_id, r.id): [r.old_rank, r.new_rank] for r in found} == want
