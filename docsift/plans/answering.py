"""Answering jobs over the question and chunk tables.

Every job that calls the answering model writes its answers table under the
cluster's shared checkpoint folder and returns it read back, so the model is
called once per prompt however often the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import fresh_dir, read_table
from docsift.operators import answer_audit as audit
from docsift.operators import answering as an
from docsift.operators import retrieval as rt
from docsift.operators.chunks import chunk_documents
from docsift.operators.hybrid import SEARCH_DEPTH, fuse_hits, keyword_hits
from docsift.operators.knn import block_top_k
from docsift.operators.named_index import open_index, store_index
from docsift.operators.questions import valid_questions
from docsift.operators.reuse import reuse_answers
from docsift.plans.ingest import rebuild_into
from docsift.plans.tables import retrieve_top_k
from docsift.functions.embedding import embed_column, hash_embedder, limited_embedder
from docsift.functions.text import guard_error
from docsift.io import cut_lineage, write_once


def answer_questions(spark: SparkSession, folder: str, job: an.AnswerJob | None = None) -> DataFrame:
    """Answers for every distinct question with the stand-in embedder and generator."""
    job = job or an.AnswerJob()
    plan = an.answer_plan(job, read_table(spark, folder, "questions"), read_table(spark, folder, "chunk_store"))
    return an.write_answers(plan, fresh_dir(spark, "answers"))


def answer_questions_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`answer_questions`, retrieving through a 64-cell inverted-file index probed at 8 cells."""
    job = an.index_chunks(an.AnswerJob(cells=64, nprobe=8), read_table(spark, folder, "chunk_store"), fresh_dir(spark, "index"))
    return answer_questions(spark, folder, job)


def index_folder(spark: SparkSession, root: str, files: DataFrame, lines: DataFrame, name: str = "manuals",
                 job: an.AnswerJob | None = None) -> None:
    """Ingest manuals and scraped files into a chunk store in ``root`` and store the index
    ``name`` of its chunks there.  A rerun embeds only texts that are new."""
    chunks = rebuild_into(spark, f"{root}/stores", files, lines)
    store_index(spark, f"{root}/indexes", name, chunks, job or an.AnswerJob())


def answer_from_index(spark: SparkSession, root: str, questions: DataFrame, name: str = "manuals",
                      job: an.AnswerJob | None = None) -> DataFrame:
    """Answers from the index ``name`` that :func:`index_folder` stored in ``root``; embeds no chunk."""
    opened, chunks = open_index(spark, f"{root}/indexes", name, job)
    return an.write_answers(an.answer_plan(opened, questions, chunks), fresh_dir(spark, "answers"))


def folder_to_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to all questions, starting from nothing but the files; a new session opens the index."""
    root = fresh_dir(spark, "answering")
    index_folder(spark, root, read_table(spark, folder, "manual_files"), read_table(spark, folder, "scrape_lines"))
    fresh = spark.newSession()
    return answer_from_index(fresh, root, read_table(fresh, folder, "questions"))


def embed_error_capture(spark: SparkSession, folder: str, settings: an.ModelSettings | None = an.ModelSettings()) -> DataFrame:
    """Vector or error of every chunk, from a stand-in for a hosted model that takes 700 characters."""
    return an.embed_with_errors(read_table(spark, folder, "chunk_store"), settings, limited_embedder(hash_embedder(), 700))


def saved_answerer_score(spark: SparkSession, folder: str) -> DataFrame:
    """Save the answering job with the place of its index, load it in a new session and answer the question table."""
    job = an.index_chunks(an.AnswerJob(), read_table(spark, folder, "chunk_store"), fresh_dir(spark, "index"))
    questions = read_table(spark, folder, "questions")
    saved = fresh_dir(spark, "answer-job")
    an.save_job(spark, job, saved, questions.orderBy("query_id").limit(5))
    fresh = spark.newSession()
    loaded, input_schema = an.load_job(fresh, saved)
    qs = read_table(fresh, folder, "questions").select(*input_schema.fieldNames())
    plan = an.answer_plan(loaded, qs, read_table(fresh, folder, "chunk_store"))
    return an.write_answers(plan, fresh_dir(fresh, "answers"))


def _prompts(spark: SparkSession, folder: str) -> DataFrame:
    qs = read_table(spark, folder, "questions")
    return rt.prompt_render(qs, read_table(spark, folder, "question_vectors"),
                            read_table(spark, folder, "chunk_vectors"), read_table(spark, folder, "chunk_store"))


def _generated(spark: SparkSession, folder: str, settings: an.ModelSettings | None) -> DataFrame:
    prompts = _prompts(spark, folder)
    out = prompts.withColumn("g", an.generate_column(F.col("prompt"), F.col("context"), settings)).select(
        "query_id", "prompt", F.col("g.answer").alias("answer"), F.col("g.error").alias("error")
    )
    return an.write_answers(out, fresh_dir(spark, "generated"))


def generate_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in generator's answer to every rendered prompt (200-word cap)."""
    return _generated(spark, folder, an.ModelSettings()).select("query_id", "prompt", "answer")


def answer_error_capture(spark: SparkSession, folder: str, settings: an.ModelSettings | None = None) -> DataFrame:
    """One model call per prompt with a 100 s timeout and no retry; failures become ``error``."""
    return _generated(spark, folder, settings or an.ModelSettings()).select("query_id", "answer", "error")


def _benchmark_hits(spark: SparkSession, folder: str, k: int = rt.DEFAULT_K):
    """Chunks of the documents and the ``k`` nearest of them per valid benchmark item."""
    chunks = cut_lineage(chunk_documents(read_table(spark, folder, "documents")))
    factory = hash_embedder(64)
    cvecs = chunks.select("doc_id", "chunk_no", embed_column("text", factory).alias("embedding")).where(
        F.col("embedding").isNotNull()).withColumn("dim", F.size("embedding"))
    items = read_table(spark, folder, "benchmark").select("item_id", "text")
    guarded = items.select("item_id", "text", guard_error(F.col("text")).alias("error"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid = guarded.where(F.col("error").isNull()).repartition(n, "item_id")
    qvecs = valid.select("item_id", embed_column("text", factory).alias("embedding")).where(
        F.col("embedding").isNotNull()).withColumn("dim", F.size("embedding"))
    hits = block_top_k(qvecs, cvecs, k, query_id="item_id", query_vec="embedding",
                       cand_ids=["doc_id", "chunk_no"], cand_vec="embedding", keys=["dim"])
    # Read back from files, Spark knows how few hits there are and need not shuffle the chunks to add their texts.
    return chunks, guarded, write_once(hits, "hits")


def benchmark_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Context and prompt of every benchmark item from its four nearest document chunks."""
    chunks, guarded, hits = _benchmark_hits(spark, folder)
    texted = hits.join(chunks, ["doc_id", "chunk_no"]).select("item_id", "rank", "text")
    valid = guarded.where(F.col("error").isNull())
    ctx = rt.stuff_context(valid.select("item_id"), texted, key="item_id")
    ok = valid.join(ctx, "item_id").select(
        "item_id", "context", rt.fill_template(F.col("context"), F.col("text")).alias("prompt"),
        F.lit(None).cast("string").alias("error"))
    bad = guarded.where(F.col("error").isNotNull()).select(
        "item_id", F.lit(None).cast("string").alias("context"), F.lit(None).cast("string").alias("prompt"), "error")
    return ok.unionByName(bad)


def benchmark_source_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item with a known source document: whether a retrieved chunk comes from one."""
    from docsift.operators.containment import containing_documents

    _, _, hits = _benchmark_hits(spark, folder)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    items = read_table(spark, folder, "benchmark").select("item_id", "text")
    sources = containing_documents(items, docs)
    per_item = sources.groupBy("item_id").agg(F.count(F.lit(1)).alias("sources"))
    found = hits.select("item_id", "doc_id").join(sources, ["item_id", "doc_id"], "left_semi") \
        .select("item_id").distinct().withColumn("found", F.lit(True))
    return per_item.join(found, "item_id", "left").select(
        "item_id", "sources", F.coalesce("found", F.lit(False)).alias("found"))


def answer_with_hosted_models(spark: SparkSession, folder: str) -> DataFrame:
    """Answers from the hosted embedding and instruction models named by the
    environment (see :mod:`docsift.operators.hosted`); without them every valid
    question gets ``'missing_settings'`` and no call is made."""
    from docsift.operators.hosted import HostedSettings, answer_with_hosted

    plan = answer_with_hosted(read_table(spark, folder, "questions"), read_table(spark, folder, "chunk_store"),
                              HostedSettings.from_environment())
    return an.write_answers(plan, fresh_dir(spark, "answers"))


def answer_reuse(spark: SparkSession, folder: str, max_distance: float = 0.1) -> DataFrame:
    """For every valid question, the answer of the nearest question answered before it, to save model calls."""
    return reuse_answers(read_table(spark, folder, "questions"), read_table(spark, folder, "model_replies"), max_distance=max_distance)


def answer_citations(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored answer, the retrieved chunk that backs it best and by how much."""
    return audit.answer_citations(read_table(spark, folder, "model_replies"), retrieve_top_k(spark, folder), read_table(spark, folder, "chunk_store"))


def outdated_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored answers that rest on manuals changed since; their questions are written as a table to ask again."""
    found = cut_lineage(audit.outdated_answers(read_table(spark, folder, "model_replies"), retrieve_top_k(spark, folder),
                                               read_table(spark, folder, "chunk_store"), read_table(spark, folder, "manual_files")))
    audit.write_questions_to_ask_again(found, read_table(spark, folder, "questions"), fresh_dir(spark, "ask-again"))
    return found


def hybrid_retrieval(spark: SparkSession, folder: str) -> DataFrame:
    """Each question's four best chunks by keywords and vectors together."""
    chunks = read_table(spark, folder, "chunk_store")
    words = keyword_hits(valid_questions(read_table(spark, folder, "questions")), chunks)
    return fuse_hits(words, retrieve_top_k(spark, folder, k=SEARCH_DEPTH), chunks)


def compare_models(old_hits: DataFrame, questions: DataFrame, chunks: DataFrame, register: str, name: str,
                   job: an.AnswerJob) -> tuple[DataFrame, an.AnswerJob]:
    """``(changes, job)``: index ``chunks`` with the model of ``job`` beside the index now called ``name``, and
    set each question's hits there against ``old_hits``.  ``switch_index`` with the returned job puts it into use."""
    spark = questions.sparkSession
    ready = store_index(spark, register, name, chunks, job, switch=False)
    place = f"{ready.index}/questions"
    an.question_vectors(valid_questions(questions), job.embedder).write.parquet(place)
    new = an.find_hits(ready, spark.read.parquet(place)).select("query_id", "id", F.col("rank").alias("new_rank"))
    old = old_hits.select("query_id", "id", F.col("rank").alias("old_rank"))
    return old.join(new, ["query_id", "id"], "full_outer").select("query_id", "id", "old_rank", "new_rank"), ready


def embedding_model_switch(spark: SparkSession, folder: str, embedder: str = "hash-64") -> DataFrame:
    """How every question's retrieved chunks change with a new embedding model; the index in use stays as it is."""
    changes, _ = compare_models(retrieve_top_k(spark, folder), read_table(spark, folder, "questions"), read_table(spark, folder, "chunk_store"),
                                fresh_dir(spark, "indexes"), "manuals", an.AnswerJob(embedder=embedder))
    return changes
