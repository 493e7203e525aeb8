"""Retrieval for a whole table of questions: nearest chunks, context, prompt.

Questions and chunks are ranked by id only; chunk texts are joined to the at
most ``k`` hits of each question afterwards, so the scoring shuffle never
carries text.  The context of a question is its hit texts in rank order joined
by a blank line (at most ``k`` rows per question, aggregated with a hash
aggregate), and the prompt is the template filled in one pass with literal
pieces around the two slots, so braces or ``%`` inside a chunk stay literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.operators.knn import block_top_k
from docsift.operators.questions import valid_questions
from docsift.operators.vectors import EXPECTED_DIM, EXPECTED_MODEL, current_chunk_vectors, is_usable

# The default answer prompt: the instruction paragraph, lead-in line and slot
# layout that the answering job's users expect, kept verbatim.
DEFAULT_TEMPLATE = """You are an assistant for home appliance users. You are answering how to, maintenance and troubleshooting questions regarding the appliances you have data on. If the question is not related to one of these topics, kindly decline to answer. If you don't know the answer, just say that you don't know, don't try to make up an answer. If the question appears to be for an appliance you don't have data on, say so.  Keep the answer as concise as possible.  Provide all answers only in English.
Use the following pieces of context to answer the question at the end:
{context}
Question: {question}
Answer:
"""

CONTEXT_SEP = "\n\n"
DEFAULT_K = 4


def usable_question_vectors(questions: DataFrame, cache: DataFrame, expected_model: str = EXPECTED_MODEL,
                            expected_dim: int = EXPECTED_DIM) -> DataFrame:
    """``query_id, embedding, model`` of valid questions with a usable cached vector."""
    ok = cache.where(is_usable(F.col("embedding"), F.col("model"), expected_model, expected_dim))
    return ok.join(valid_questions(questions).select("query_id"), "query_id", "left_semi").select(
        "query_id", "embedding", "model"
    )


def with_vector_key(df: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Add ``dim``, so only vectors of one model and length are compared."""
    return df.withColumn("dim", F.size(vec_col))


def nearest_chunks(qvecs: DataFrame, cvecs: DataFrame, k: int = DEFAULT_K, query_id: str = "query_id") -> DataFrame:
    """``query_id, rank, id, distance`` over vectors with ``model`` columns.
    NULL or all-zero vectors take no part."""
    def clean(df):
        return with_vector_key(df.where(F.col("embedding").isNotNull() & ~F.forall("embedding", lambda x: x == 0.0)))

    return block_top_k(
        clean(qvecs), clean(cvecs), k,
        query_id=query_id, query_vec="embedding", cand_ids=["id"], cand_vec="embedding", keys=["model", "dim"],
    )


def attach_text(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add each hit's chunk text (join after top-k: at most k rows per question)."""
    return hits.join(chunks.select("id", "text"), "id").select("query_id", "rank", "id", "distance", "text")


def retrieve_top_k(questions: DataFrame, question_vectors: DataFrame, chunk_vectors: DataFrame, chunks: DataFrame,
                   k: int = DEFAULT_K, expected_model: str = EXPECTED_MODEL, expected_dim: int = EXPECTED_DIM) -> DataFrame:
    """Exact ``k`` nearest chunks of every valid question with a usable vector."""
    qv = usable_question_vectors(questions, question_vectors, expected_model, expected_dim)
    cv = current_chunk_vectors(chunk_vectors, chunks, expected_model, expected_dim).select("id", "embedding", "model")
    return attach_text(nearest_chunks(qv, cv, k), chunks)


def stuff_context(question_ids: DataFrame, hits: DataFrame, key: str = "query_id") -> DataFrame:
    """``key, context, hits``: hit texts in rank order joined by a blank line;
    questions without hits get ``''`` and 0."""
    per_q = hits.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_h"))
    joined = question_ids.join(per_q, key, "left")
    texts = F.transform(F.coalesce("_h", F.array().cast("array<struct<rank:int,text:string>>")), lambda x: x["text"])
    return joined.select(
        key,
        F.array_join(texts, CONTEXT_SEP).alias("context"),
        F.size(texts).cast("int").alias("hits"),
    ).drop("_h")


def context_stuffing(questions: DataFrame, question_vectors: DataFrame, chunk_vectors: DataFrame,
                     chunks: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Context of every valid question (including those without hits)."""
    hits = retrieve_top_k(questions, question_vectors, chunk_vectors, chunks, k)
    return stuff_context(valid_questions(questions).select("query_id"), hits)


def fill_template(context: Column, question: Column, template: str = DEFAULT_TEMPLATE) -> Column:
    """The template with ``{context}`` and ``{question}`` replaced in one pass."""
    slots = {"{context}": context, "{question}": question}
    positions = sorted((template.index(s), s) for s in slots)
    if len(positions) != 2 or any(template.count(s) != 1 for s in slots):
        raise ValueError("the template needs exactly one {context} and one {question}")
    parts: list[Column] = []
    cursor = 0
    for pos, slot in positions:
        parts.append(F.lit(template[cursor:pos]))
        parts.append(F.coalesce(slots[slot], F.lit("")))
        cursor = pos + len(slot)
    parts.append(F.lit(template[cursor:]))
    return F.concat(*parts)


def prompt_render(questions: DataFrame, question_vectors: DataFrame, chunk_vectors: DataFrame, chunks: DataFrame,
                  template: str = DEFAULT_TEMPLATE, k: int = DEFAULT_K) -> DataFrame:
    """``query_id, query, context, prompt`` for every row of the context table."""
    ctx = context_stuffing(questions, question_vectors, chunk_vectors, chunks, k)
    joined = ctx.join(valid_questions(questions), "query_id")
    return joined.select("query_id", "query", "context", fill_template(F.col("context"), F.col("query"), template).alias("prompt"))


def retrieval_hit_counts(questions: DataFrame, question_vectors: DataFrame, chunk_vectors: DataFrame,
                         chunks: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per current indexed chunk: hits over all valid questions, rank-1 hits,
    and the number of other chunk ids with exactly the same text."""
    cv = current_chunk_vectors(chunk_vectors, chunks).select("id", "embedding", "model")
    qv = usable_question_vectors(questions, question_vectors)
    hits = nearest_chunks(qv, cv, k)
    per_id = hits.groupBy("id").agg(
        F.count(F.lit(1)).alias("hits"), F.count(F.when(F.col("rank") == 1, True)).alias("top_hits")
    )
    ids = chunks.select("id", "text").dropDuplicates(["id"])
    alike = ids.groupBy(F.xxhash64("text").alias("_h"), "text").agg(F.count(F.lit(1)).alias("_n"))
    texts = ids.join(alike, (ids["text"] == alike["text"]), "left").select(
        ids["id"], (F.coalesce(F.col("_n"), F.lit(1)) - 1).alias("texts_alike")
    )
    return cv.select("id").join(per_id, "id", "left").join(texts, "id", "left").select(
        "id",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("top_hits", F.lit(0)).cast("bigint").alias("top_hits"),
        F.coalesce("texts_alike", F.lit(0)).cast("bigint").alias("texts_alike"),
    )


def knn_graph(vectors: DataFrame, k: int = 4, *, key: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``key, rank, neighbour_id, distance``: each vector's ``k`` nearest other
    vectors of the same length (NULL or all-zero vectors take no part)."""
    clean = vectors.where(F.col(vec_col).isNotNull() & ~F.forall(vec_col, lambda x: x == 0.0)).select(
        key, F.col(vec_col).alias("embedding"), F.size(vec_col).alias("dim")
    )
    cands = clean.withColumnRenamed(key, "neighbour_id")
    return block_top_k(
        clean, cands, k, query_id=key, query_vec="embedding", cand_ids=["neighbour_id"], cand_vec="embedding",
        keys=["dim"], exclude_self=True,
    )


def embeddings_knn_graph(embeddings: DataFrame, k: int = 4) -> DataFrame:
    """Exact 4-nearest-neighbour graph of an ``embeddings`` table, with labels."""
    graph = knn_graph(embeddings, k)
    labels = embeddings.select(F.col("vec_id").alias("neighbour_id"), "label")
    return graph.join(labels, "neighbour_id").select("vec_id", "rank", "neighbour_id", "distance", "label")
