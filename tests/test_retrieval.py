"""Blocked top-k search against a brute-force NumPy search, and retrieval rules."""

import numpy as np
from pyspark.sql import functions as F
import pytest

from conftest import duck
from docsift.io import read_table
from docsift.operators.knn import block_top_k
from docsift.operators import retrieval as rt


def brute_top_k(Q, C, qids, cids, k, exclude_self=False):
    out = {}
    for i, q in enumerate(Q):
        d = ((C - q) ** 2).sum(1)
        order = sorted(range(len(C)), key=lambda j: (round(d[j], 9), cids[j]))
        if exclude_self:
            order = [j for j in order if cids[j] != qids[i]]
        out[qids[i]] = [cids[j] for j in order[:k]]
    return out


@pytest.mark.parametrize("max_q,max_c", [(1024, 4096), (3, 5)])
def test_block_top_k_equals_brute_force(spark, max_q, max_c):
    rng = np.random.default_rng(3)
    C = np.round(rng.normal(size=(60, 5)), 1)
    C[10] = C[11]  # an exact tie, broken by id
    Q = np.round(rng.normal(size=(17, 5)), 1)
    qdf = spark.createDataFrame([(i, [float(x) for x in v], 5) for i, v in enumerate(Q)], "qid long, v array<double>, dim int")
    cdf = spark.createDataFrame([(100 + j, [float(x) for x in v], 5) for j, v in enumerate(C)], "cid long, v array<double>, dim int")
    got = block_top_k(qdf, cdf, 4, query_id="qid", query_vec="v", cand_ids=["cid"], cand_vec="v", keys=["dim"],
                      max_queries=max_q, max_candidates=max_c)
    rows = got.orderBy("qid", "rank").collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r["qid"], []).append(r["cid"])
        assert r["distance"] == pytest.approx(float(((Q[r["qid"]] - C[r["cid"] - 100]) ** 2).sum()))
    assert by_q == brute_top_k(Q, C, list(range(len(Q))), list(range(100, 160)), 4)


def test_fewer_candidates_than_k_and_mixed_lengths(spark):
    qdf = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0, 0.0])], "qid long, v array<double>").selectExpr(
        "qid", "v", "size(v) AS dim")
    cdf = spark.createDataFrame([(7, [0.0, 1.0]), (8, [0.5, 0.5])], "cid long, v array<double>").selectExpr(
        "cid", "v", "size(v) AS dim")
    got = block_top_k(qdf, cdf, 4, query_id="qid", query_vec="v", cand_ids=["cid"], cand_vec="v", keys=["dim"]).collect()
    assert sorted((r["qid"], r["rank"], r["cid"]) for r in got) == [(1, 1, 7), (1, 2, 8)]


def test_retrieve_top_k_matches_brute_force_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tables = [read_table(spark, folder, t) for t in ("questions", "question_vectors", "chunk_vectors", "chunk_store")]
    got = rt.retrieve_top_k(*tables).select("query_id", "rank", "id").collect()
    sql = f"""
    WITH cur AS ({_current_sql()}),
    q AS (SELECT DISTINCT v.query_id, v.embedding, v.model FROM question_vectors v JOIN questions USING (query_id)
          WHERE v.embedding IS NOT NULL AND v.model = 'embed-v2' AND len(v.embedding) = 384
            AND NOT list_bool_and(list_transform(v.embedding, lambda x: x = 0))
            AND NOT regexp_full_match(coalesce(query, ''), '\\s*')),
    d AS (SELECT q.query_id, cur.id,
                 list_sum(list_transform(list_zip(q.embedding, cur.embedding), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2)) AS dist
          FROM q JOIN cur ON q.model = cur.model)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(dist, 9), id) AS rank, id FROM d QUALIFY rank <= 4
    """
    want = duck(folder, sql, ["questions", "question_vectors", "chunk_vectors", "chunk_store"])
    assert sorted(tuple(r) for r in got) == sorted(want)


def _current_sql():
    return """
    SELECT id, embedding, model FROM (
      SELECT *, count(DISTINCT hash(embedding::VARCHAR, model)) OVER (PARTITION BY id, indexed_at) AS variants,
             rank() OVER (PARTITION BY id ORDER BY indexed_at DESC) AS r FROM chunk_vectors)
    WHERE r = 1 AND variants = 1 AND embedding IS NOT NULL AND model = 'embed-v2' AND len(embedding) = 384
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0)) AND id IN (SELECT id FROM chunk_store)
    QUALIFY row_number() OVER (PARTITION BY id) = 1
    """


def test_fill_template_keeps_braces_literal(spark):
    df = spark.createDataFrame([("{question} 100%", "what {context}?")], "c string, q string")
    out = df.select(rt.fill_template(df.c, df.q, "A {context} B {question} C").alias("p")).first()["p"]
    assert out == "A {question} 100% B what {context}? C"


def test_worked_retrieval_case_with_ties_and_bad_vectors(spark):
    from docsift.operators.retrieval import nearest_chunks

    q = spark.createDataFrame([(1, [1.0, 0.0], "m"), (2, [0.0, 0.0], "m"), (3, None, "m"), (4, [1.0, 0.0, 0.0], "m")],
                              "query_id long, embedding array<float>, model string")
    c = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.8, 0.6]), (6, [0.6, 0.8]), (3, [0.0, 1.0]), (4, [0.0, -1.0]),
                               (5, [-1.0, 0.0]), (7, [0.0, 0.0]), (8, None)], "id long, embedding array<float>") \
        .withColumn("model", F.lit("m"))
    rows = nearest_chunks(q, c).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["id"]) for r in rows] == [(1, 1, 1), (1, 2, 2), (1, 3, 6), (1, 4, 3)]
    assert [round(r["distance"], 6) for r in rows] == [0.0, 0.4, 0.8, 2.0]
    empty = c.where(F.lit(False))
    assert nearest_chunks(q, empty).count() == 0


def test_embeddings_split_matches_worked_neighbours(spark, data_root):
    emb = read_table(spark, f"{data_root}/sf0.01", "embeddings").withColumn("dim", F.size("embedding"))
    qs = emb.where(F.col("vec_id") < 10)
    cands = emb.where(F.col("vec_id") >= 10).withColumnRenamed("vec_id", "cid")
    got = block_top_k(qs, cands, 4, query_id="vec_id", query_vec="embedding", cand_ids=["cid"], cand_vec="embedding",
                      keys=["dim"]).where(F.col("vec_id") < 2).orderBy("vec_id", "rank").collect()
    assert [r["cid"] for r in got] == [365, 334, 387, 423, 386, 27, 407, 195]


def test_vectors_are_copied_a_few_times_only(spark):
    from docsift.operators.knn import _blocks, _spots

    n = 60000
    rows = spark.range(n).select(F.array(F.col("id").cast("double"), F.lit(1.0)).alias("_vec"), F.lit(2).alias("dim"))
    both = _spots(rows, ["dim"])
    grid, _ = _blocks(both, both, ["dim"], 4, 1 << 20)
    # Blocks of 1,024 queries would copy each candidate 59 times.
    assert max(grid.select("_qblocks", "_cblocks").first()) <= 2 + (3 * spark.sparkContext.defaultParallelism) ** 0.5


def test_equal_vectors_keep_their_own_ids(spark):
    same = [1.0, 0.0]
    rows = spark.createDataFrame([(i, same, 1) for i in range(7)] + [(9, [0.0, 1.0], 1)], "id long, v array<float>, dim int")
    got = block_top_k(rows.withColumnRenamed("id", "q"), rows, 3, query_id="q", query_vec="v", cand_ids=["id"], cand_vec="v",
                      keys=["dim"], exclude_self=True).orderBy("q", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r["q"], []).append(r["id"])
    assert found == {q: [i for i in range(7) if i != q][:3] for q in (*range(7), 9)}


def test_search_copies_no_vector_for_blocks_or_cells(spark):
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(40, 3)), 1)
    # Every vector comes three times, in other partitions, and lists two cells.
    rows = [(i, [float(x) for x in points[i % 40]], 3, [i % 40 % 2, 2]) for i in range(120)]
    table = spark.createDataFrame(rows, "id long, v array<double>, dim int, cells array<int>").repartition(5)
    for cells in (None, "cells"):
        hits = block_top_k(table.withColumnRenamed("id", "q"), table, 4, query_id="q", query_vec="v", cand_ids=["id"], cand_vec="v",
                           keys=["dim"], exclude_self=True, max_queries=7, max_candidates=5, cells=cells)
        plan = hits._jdf.queryExecution().toString()
        assert "CartesianProduct" in plan and "explode" not in plan
        found = {}
        for r in hits.orderBy("q", "rank").collect():
            found.setdefault(r["q"], []).append(r["id"])
        every = points[np.arange(120) % 40]
        assert found == brute_top_k(every, every, list(range(120)), list(range(120)), 4, exclude_self=True)
