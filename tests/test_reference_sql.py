"""Table operators against their reference SQL, on the small and the odd tables."""

import pytest

from conftest import duck, rows_of, sorted_rows
from docsift.io import read_table
from docsift.operators import chunks as ch
from docsift.operators import questions as qs
from docsift.operators import vectors as vc
from docsift.sources import manuals as mf
from docsift.sources import scrape as sc

CASES = [
    ("question_guard", lambda s, d: qs.question_guard(read_table(s, d, "questions")), qs.QUESTION_GUARD_SQL, ["questions"]),
    ("frequent_questions", lambda s, d: qs.frequent_questions(read_table(s, d, "questions")), qs.FREQUENT_QUESTIONS_SQL, ["questions"]),
    ("list_manual_files", lambda s, d: mf.list_manual_files(read_table(s, d, "manual_files")), mf.LIST_MANUAL_FILES_SQL, ["manual_files"]),
    ("new_manual_files", lambda s, d: mf.new_manual_files(read_table(s, d, "manual_files"), read_table(s, d, "file_ledger")),
     mf.NEW_MANUAL_FILES_SQL, ["manual_files", "file_ledger"]),
    ("ledger_reconcile", lambda s, d: mf.ledger_reconcile(read_table(s, d, "manual_files"), read_table(s, d, "file_ledger")),
     mf.LEDGER_RECONCILE_SQL, ["manual_files", "file_ledger"]),
    ("stale_manual_chunks", lambda s, d: mf.stale_manual_chunks(read_table(s, d, "chunk_store"), read_table(s, d, "manual_files")),
     mf.STALE_MANUAL_CHUNKS_SQL, ["manual_files", "chunk_store"]),
    ("chunk_change_feed", lambda s, d: ch.chunk_change_feed(read_table(s, d, "chunk_store"), 0), ch.CHUNK_CHANGE_FEED_SQL, ["chunk_store"]),
    ("duplicate_chunks", lambda s, d: ch.duplicate_chunks(read_table(s, d, "chunk_store")), ch.DUPLICATE_CHUNKS_SQL, ["chunk_store"]),
    ("chunk_store_audit", lambda s, d: ch.chunk_store_audit(read_table(s, d, "chunk_store")), ch.CHUNK_STORE_AUDIT_SQL, ["chunk_store"]),
    ("scrape_file_text", lambda s, d: sc.scrape_file_text(read_table(s, d, "scrape_lines")), sc.SCRAPE_FILE_TEXT_SQL, ["scrape_lines"]),
    ("vector_quality_audit", lambda s, d: vc.vector_quality_audit(read_table(s, d, "chunk_vectors"), read_table(s, d, "chunk_store")),
     vc.VECTOR_QUALITY_AUDIT_SQL, ["chunk_vectors", "chunk_store"]),
    ("index_coverage_gap", lambda s, d: vc.index_coverage_gap(read_table(s, d, "chunk_vectors"), read_table(s, d, "chunk_store")),
     vc.INDEX_COVERAGE_GAP_SQL, ["chunk_vectors", "chunk_store"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, tables):
    folder = f"{data_root}/{scale}" if scale != "odd" else f"{data_root.rstrip('/')}/odd"
    got = rows_of(job(spark, folder))
    want = sorted_rows(duck(folder, sql, tables))
    assert got == want
