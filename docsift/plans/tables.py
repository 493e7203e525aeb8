"""Jobs over the question, reply, chunk and vector tables.

Each job takes a session and the folder that holds the tables (one Parquet
dataset per table, ``<folder>/<name>.parquet``) and returns a DataFrame, so it
can be written, joined further or inspected with ``explain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsift.io import cut_lineage, fresh_dir, read_table
from docsift.operators import chunks as ch
from docsift.operators import questions as qs
from docsift.operators import replies as rp
from docsift.operators import retrieval as rt
from docsift.operators import vectors as vc
from docsift.sources import manuals as mf
from docsift.sources import scrape as sc


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def question_guard(spark: SparkSession, folder: str) -> DataFrame:
    return qs.question_guard(_t(spark, folder, "questions"))


def question_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accepted and the quarantined questions as two tables and return both."""
    where = fresh_dir(spark, "intake")
    return qs.write_intake(qs.question_intake(_t(spark, folder, "questions")), f"{where}/accepted", f"{where}/quarantine")


def request_encode(spark: SparkSession, folder: str) -> DataFrame:
    return qs.request_encode(_t(spark, folder, "questions"))


def conversation_questions(spark: SparkSession, folder: str) -> DataFrame:
    return qs.conversation_questions(_t(spark, folder, "conversations"))


def frequent_questions(spark: SparkSession, folder: str) -> DataFrame:
    return qs.frequent_questions(_t(spark, folder, "questions"))


def response_decode(spark: SparkSession, folder: str) -> DataFrame:
    return rp.response_decode(_t(spark, folder, "model_replies"))


def collect_model_answers(spark: SparkSession, folder: str) -> DataFrame:
    return rp.collect_model_answers(_t(spark, folder, "model_replies"))


def model_call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return rp.model_call_outcomes(_t(spark, folder, "model_replies"))


def reply_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rp.reply_latency_quantiles(_t(spark, folder, "model_replies"))


def session_turns(spark: SparkSession, folder: str) -> DataFrame:
    return rp.session_turns(_t(spark, folder, "questions"), _t(spark, folder, "model_replies"))


def answer_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the work list of the next answering run and return it."""
    queue = rp.answer_retry_queue(_t(spark, folder, "questions"), _t(spark, folder, "model_replies"))
    return rp.write_retry_queue(queue, fresh_dir(spark, "retry-queue"))


def chunk_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ch.chunk_documents(_t(spark, folder, "documents"))


def chunk_udf_sql(spark: SparkSession, folder: str) -> DataFrame:
    return ch.chunk_udf_sql(spark, _t(spark, folder, "documents"))


def chunk_change_feed(spark: SparkSession, folder: str, since: int = 0) -> DataFrame:
    return ch.chunk_change_feed(_t(spark, folder, "chunk_store"), since)


def duplicate_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return ch.duplicate_chunks(_t(spark, folder, "chunk_store"))


def chunk_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ch.chunk_store_audit(_t(spark, folder, "chunk_store"))


def hash_embed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return vc.hash_embed_documents(_t(spark, folder, "documents"))


def embed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return vc.embed_chunks(_t(spark, folder, "chunk_store"))


def embed_questions(spark: SparkSession, folder: str) -> DataFrame:
    return vc.embed_questions(_t(spark, folder, "questions"))


def question_vector_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the questions without a usable cached vector, write the cache with them
    in place of stale rows, and return the new vectors."""
    cache = _t(spark, folder, "question_vectors")
    fresh = cut_lineage(vc.question_vector_backfill(_t(spark, folder, "questions"), cache))
    vc.upsert_question_vectors(cache, fresh, fresh_dir(spark, "question-vectors"))
    return fresh


def vector_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return vc.vector_quality_audit(_t(spark, folder, "chunk_vectors"), _t(spark, folder, "chunk_store"))


def current_chunk_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return vc.current_chunk_vectors(_t(spark, folder, "chunk_vectors"), _t(spark, folder, "chunk_store"))


def index_coverage_gap(spark: SparkSession, folder: str) -> DataFrame:
    return vc.index_coverage_gap(_t(spark, folder, "chunk_vectors"), _t(spark, folder, "chunk_store"))


def _retrieval_inputs(spark: SparkSession, folder: str):
    return (_t(spark, folder, "questions"), _t(spark, folder, "question_vectors"),
            _t(spark, folder, "chunk_vectors"), _t(spark, folder, "chunk_store"))


def retrieve_top_k(spark: SparkSession, folder: str, k: int = rt.DEFAULT_K) -> DataFrame:
    return rt.retrieve_top_k(*_retrieval_inputs(spark, folder), k=k)


def context_stuffing(spark: SparkSession, folder: str) -> DataFrame:
    return rt.context_stuffing(*_retrieval_inputs(spark, folder))


def prompt_render(spark: SparkSession, folder: str) -> DataFrame:
    return rt.prompt_render(*_retrieval_inputs(spark, folder))


def retrieval_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rt.retrieval_hit_counts(*_retrieval_inputs(spark, folder))


def embeddings_knn_graph(spark: SparkSession, folder: str) -> DataFrame:
    return rt.embeddings_knn_graph(_t(spark, folder, "embeddings"))


def list_manual_files(spark: SparkSession, folder: str) -> DataFrame:
    return mf.list_manual_files(_t(spark, folder, "manual_files"))


def new_manual_files(spark: SparkSession, folder: str) -> DataFrame:
    return mf.new_manual_files(_t(spark, folder, "manual_files"), _t(spark, folder, "file_ledger"))


def ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return mf.ledger_reconcile(_t(spark, folder, "manual_files"), _t(spark, folder, "file_ledger"))


def pdf_page_text(spark: SparkSession, folder: str) -> DataFrame:
    return mf.pdf_page_text(_t(spark, folder, "manual_files"))


def manual_text_assembly(spark: SparkSession, folder: str) -> DataFrame:
    return mf.manual_text_assembly(_t(spark, folder, "manual_files"))


def manual_ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    return mf.manual_ingest_errors(_t(spark, folder, "manual_files"))


def stale_manual_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return mf.stale_manual_chunks(_t(spark, folder, "chunk_store"), _t(spark, folder, "manual_files"))


def scrape_file_text(spark: SparkSession, folder: str) -> DataFrame:
    return sc.scrape_file_text(_t(spark, folder, "scrape_lines"))


def scrape_records(spark: SparkSession, folder: str) -> DataFrame:
    return sc.scrape_records(_t(spark, folder, "scrape_lines"))


def chunk_scrape_records(spark: SparkSession, folder: str) -> DataFrame:
    return sc.chunk_scrape_records(_t(spark, folder, "scrape_lines"))


def fault_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return mf.fault_code_coverage(_t(spark, folder, "questions"), _t(spark, folder, "manual_files"))
