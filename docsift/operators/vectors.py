"""Vector tables: embedding jobs, usability checks and the current index view.

A vector row is *usable* when its embedding is not NULL, not all zero, and its
model and length equal the expected ones.  The current row of an id is its
latest write; two different rows tied for latest leave the id without one.
All of it is column expressions and hash aggregates (``max`` of a struct picks
the latest row), so a re-indexed hot id never needs a window over its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions.embedding import EmbedderFactory, embed_column, hash_embedder
from docsift.operators.questions import valid_questions

EXPECTED_MODEL = "embed-v2"
EXPECTED_DIM = 384


def is_zero(vec: Column) -> Column:
    """True when every element is 0 (an empty array counts as zero)."""
    return F.forall(vec, lambda x: x == F.lit(0.0))


def defect(vec: Column, model: Column, expected_model: str, expected_dim: int) -> Column:
    """NULL for a usable vector, else the first defect in the order
    ``null_vector``, ``wrong_model``, ``wrong_dimension``, ``zero_vector``."""
    return (
        F.when(vec.isNull(), "null_vector")
        .when(model.isNull() | (model != F.lit(expected_model)), "wrong_model")
        .when(F.size(vec) != F.lit(expected_dim), "wrong_dimension")
        .when(is_zero(vec), "zero_vector")
    )


def is_usable(vec: Column, model: Column, expected_model: str, expected_dim: int) -> Column:
    return defect(vec, model, expected_model, expected_dim).isNull()


def latest_rows(vectors: DataFrame, key: str = "id", ts: str = "indexed_at") -> DataFrame:
    """Per ``key``: its latest row (``embedding, model, <ts>``) and ``tie``,
    true when another different row has the same latest timestamp."""
    digest = F.xxhash64(F.to_json(F.col("embedding")), "model")
    # One grouping, so that vectors are moved once: the greatest and the least digest of the latest time tell ties.
    latest = vectors.groupBy(key).agg(
        F.max(F.struct(ts, digest.alias("digest"), F.struct("embedding", "model").alias("row"))).alias("l"),
        F.max(F.struct(ts, F.bitwise_not(digest).alias("digest"))).alias("least"),
    )
    return latest.select(
        key,
        F.col(f"l.{ts}").alias(ts),
        F.col("l.row.embedding").alias("embedding"),
        F.col("l.row.model").alias("model"),
        (F.col("l.digest") != F.bitwise_not("least.digest")).alias("tie"),
    )


def vector_quality_audit(vectors: DataFrame, chunks: DataFrame,
                         expected_model: str = EXPECTED_MODEL, expected_dim: int = EXPECTED_DIM) -> DataFrame:
    """Status of every exported vector row: ``orphan``, ``superseded``, a
    defect, or ``ok``."""
    ids = chunks.select("id").distinct().withColumn("_has_chunk", F.lit(True))
    newest = vectors.groupBy("id").agg(F.max("indexed_at").alias("_newest"))
    rows = vectors.join(ids, "id", "left").join(newest, "id")
    status = (
        F.when(F.col("_has_chunk").isNull(), "orphan")
        .when(F.col("indexed_at") < F.col("_newest"), "superseded")
        .otherwise(F.coalesce(defect(F.col("embedding"), F.col("model"), expected_model, expected_dim), F.lit("ok")))
    )
    return rows.select("id", "indexed_at", status.alias("status"))


def current_chunk_vectors(vectors: DataFrame, chunks: DataFrame,
                          expected_model: str = EXPECTED_MODEL, expected_dim: int = EXPECTED_DIM) -> DataFrame:
    """One current usable vector per existing chunk: ``id, embedding, model, indexed_at``."""
    latest = latest_rows(vectors)
    ok = latest.where(~F.col("tie") & is_usable(F.col("embedding"), F.col("model"), expected_model, expected_dim))
    return ok.join(chunks.select("id").distinct(), "id", "left_semi").select("id", "embedding", "model", "indexed_at")


def index_coverage_gap(vectors: DataFrame, chunks: DataFrame,
                       expected_model: str = EXPECTED_MODEL, expected_dim: int = EXPECTED_DIM) -> DataFrame:
    """Chunks without a usable current vector and why: ``missing``, ``tie``
    or the defect of the latest row."""
    latest = latest_rows(vectors)
    ids = chunks.select("id").distinct()
    joined = ids.join(latest, "id", "left")
    reason = (
        F.when(F.col("indexed_at").isNull(), "missing")
        .when(F.col("tie"), "tie")
        .otherwise(defect(F.col("embedding"), F.col("model"), expected_model, expected_dim))
    )
    return joined.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def _spread(df: DataFrame, key: str) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key)


def hash_embed_documents(documents: DataFrame, dim: int = 64) -> DataFrame:
    """``doc_id, embedding, model`` with the offline hashing embedder."""
    factory = hash_embedder(dim)
    return _spread(documents.select("doc_id", "text"), "doc_id").select(
        "doc_id", embed_column("text", factory).alias("embedding"), F.lit(factory().model).alias("model")
    )


def embed_texts(df: DataFrame, key: str, text_col: str, embedder: EmbedderFactory) -> DataFrame:
    """``key, embedding, model`` for every row, texts embedded as stored."""
    model = embedder().model
    return _spread(df.select(key, text_col), key).select(
        key, embed_column(text_col, embedder).alias("embedding"), F.lit(model).alias("model")
    )


def embed_chunks(chunks: DataFrame, embedder: EmbedderFactory | None = None) -> DataFrame:
    """``id, embedding, model`` for every stored chunk."""
    return embed_texts(chunks.dropDuplicates(["id"]), "id", "text", embedder or hash_embedder())


def embed_questions(questions: DataFrame, embedder: EmbedderFactory | None = None) -> DataFrame:
    """``query_id, embedding, model`` for every valid question, embedded once."""
    return embed_texts(valid_questions(questions), "query_id", "query", embedder or hash_embedder())


def question_vector_backfill(questions: DataFrame, cache: DataFrame, embedder: EmbedderFactory | None = None,
                             expected_model: str | None = None, expected_dim: int | None = None) -> DataFrame:
    """Vectors for valid questions that have no usable cached vector.  The
    expected model and length default to those of the configured embedder."""
    embedder = embedder or hash_embedder()
    probe = embedder()
    model = expected_model or probe.model
    dim = expected_dim or probe.dim
    usable = cache.where(is_usable(F.col("embedding"), F.col("model"), model, dim)).select("query_id")
    todo = valid_questions(questions).join(usable, "query_id", "left_anti")
    return embed_texts(todo, "query_id", "query", embedder)


def upsert_question_vectors(cache: DataFrame, fresh: DataFrame, path: str) -> DataFrame:
    """Write the cache with ``fresh`` rows replacing any earlier row of their
    ``query_id``; returns the new cache read back from ``path``."""
    kept = cache.join(fresh.select("query_id"), "query_id", "left_anti")
    stamp = F.current_timestamp().alias("embedded_at")
    merged = kept.select("query_id", "embedding", "model", "embedded_at").unionByName(
        fresh.select("query_id", "embedding", "model", stamp)
    )
    merged.write.mode("overwrite").parquet(path)
    return cache.sparkSession.read.parquet(path)


# Reference SQL (DuckDB dialect, tables as views) for the index audits; the
# tests compare the DataFrame operators with it.
_DEFECT_SQL = """CASE WHEN embedding IS NULL THEN 'null_vector'
     WHEN model IS NULL OR model <> 'embed-v2' THEN 'wrong_model'
     WHEN len(embedding) <> 384 THEN 'wrong_dimension'
     WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero_vector' END"""

VECTOR_QUALITY_AUDIT_SQL = f"""
SELECT v.id, v.indexed_at,
       CASE WHEN v.id NOT IN (SELECT id FROM chunk_store) THEN 'orphan'
            WHEN v.indexed_at < max(v.indexed_at) OVER (PARTITION BY v.id) THEN 'superseded'
            ELSE coalesce({_DEFECT_SQL}, 'ok') END AS status
FROM chunk_vectors v
"""

INDEX_COVERAGE_GAP_SQL = f"""
WITH latest AS (
  SELECT id, indexed_at, embedding, model,
         count(DISTINCT hash(embedding::VARCHAR, model)) OVER (PARTITION BY id, indexed_at) AS variants,
         rank() OVER (PARTITION BY id ORDER BY indexed_at DESC) AS r
  FROM chunk_vectors),
one AS (SELECT DISTINCT ON (id) * FROM latest WHERE r = 1)
SELECT c.id,
       CASE WHEN one.id IS NULL THEN 'missing' WHEN variants > 1 THEN 'tie' ELSE {_DEFECT_SQL} END AS reason
FROM (SELECT DISTINCT id FROM chunk_store) c LEFT JOIN one ON c.id = one.id
WHERE reason IS NOT NULL
"""
