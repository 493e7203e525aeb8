"""Ingest jobs: bootstrap, incremental manual and text ingest, rebuild.

Each job runs against a chunk store.  The ``(spark, folder)`` entry points
create a store under the cluster's shared checkpoint folder whose existing
tables are the ``chunk_store`` and ``file_ledger`` tables of ``folder``, run
the job against it and return the rows the run added; the ``*_into`` functions
take any store.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import cut_lineage, fresh_dir, read_table
from docsift.operators.chunks import chunk_lines, explode_chunks
from docsift.operators.ingest import ChunkStore, Overtaken, commit_chunks, current_store, switch_store
from docsift.operators.manual_ingest import ingest_manuals, manual_batch, refresh_manuals
from docsift.sources.manuals import current_versions, ledger_names
from docsift.sources.scrape import distinct_lines, scrape_file_text

CHUNK_COLS = ["id", "text", "source", "chunk_no", "batch_id"]


def seeded_store(spark: SparkSession, folder: str, with_ledger: bool = True, with_vectors: bool = False) -> ChunkStore:
    """A new store whose existing rows are the tables of ``folder``."""
    store = ChunkStore(spark, fresh_dir(spark, "store"))
    ledger = read_table(spark, folder, "file_ledger") if with_ledger else None
    store.bootstrap(read_table(spark, folder, "chunk_store"), ledger, read_table(spark, folder, "chunk_vectors") if with_vectors else None)
    return store


def bootstrap_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing store tables, keep existing rows; run twice to show it changes nothing."""
    store = seeded_store(spark, folder)
    return store.bootstrap()


def ingest_manuals_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk every manual whose name the ledger lacks; append chunks, then names."""
    store = seeded_store(spark, folder)
    return ingest_manuals(store, read_table(spark, folder, "manual_files")).select(*CHUNK_COLS)


def refresh_stale_manuals(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table after re-ingesting overwritten manuals and removing gone ones."""
    return refresh_manuals(seeded_store(spark, folder, with_vectors=True), read_table(spark, folder, "manual_files"))


def parallel_ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What two manual runs and one text run add that start together on one store."""
    store = seeded_store(spark, folder)
    files, lines = read_table(spark, folder, "manual_files"), read_table(spark, folder, "scrape_lines")
    runs = [lambda: ingest_manuals(store, files), lambda: ingest_manuals(store, files), lambda: ingest_scrape_text_into(store, lines)]
    with ThreadPoolExecutor(len(runs)) as pool:
        for run in [pool.submit(run) for run in runs]:
            run.result()
    added = store.read("batches").where("kind in ('manuals', 'scrape')").select("batch_id")
    return store.read("chunks").join(F.broadcast(added), "batch_id", "left_semi").select(*CHUNK_COLS)


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows one manual ingest run adds."""
    store = seeded_store(spark, folder)
    ingest_manuals(store, read_table(spark, folder, "manual_files"))
    # Manuals without text add names but no chunks, so the batch comes from the log.
    batch = store.read("batches").where("kind = 'manuals'").agg(F.max("batch_id")).first()[0]
    ledger = store.read("ledger")
    if batch is None:
        return ledger.where(F.lit(False)).select("file_name", "batch_id")
    return ledger.where(F.col("batch_id") == batch).select("file_name", "batch_id")


def scrape_chunks(lines: DataFrame) -> DataFrame:
    """``source, chunk_no, text``: each scraped file's flat text, chunked.

    Files are chunked line by line.  A line feed inside a value outranks the spaces between words
    anywhere in its file, so the few files with one are put together first."""
    folded = lines.where(F.contains("value", F.lit("\n"))).select(F.col("uri").alias("folded")).distinct()
    same = F.col("uri").eqNullSafe(F.col("folded"))
    plain = chunk_lines(distinct_lines(lines.join(folded, same, "left_anti"))).withColumnRenamed("uri", "source")
    flat = scrape_file_text(lines.join(folded, same, "left_semi")).select(F.col("uri").alias("source"), "text")
    return plain.unionByName(explode_chunks(flat, ["source"], "text"))


def ingest_scrape_text_into(store: ChunkStore, lines: DataFrame, use_ledger: bool = False) -> DataFrame:
    """Append the chunks of every scraped file (skipping ledger names when
    ``use_ledger``) as one batch; returns the rows added."""
    while True:
        seen, fresh, names = store.version(), lines, None
        if use_ledger:
            known = ledger_names(store.read("ledger")).withColumnRenamed("file_name", "uri")
            fresh = lines.join(known, "uri", "left_anti")
            names = cut_lineage(fresh.select(F.col("uri").alias("file_name")).distinct())
            if names.isEmpty():
                return store.read("chunks").where(F.lit(False)).select(*CHUNK_COLS)
        try:
            return commit_chunks(store, cut_lineage(scrape_chunks(fresh)), "scrape", seen=seen, ledger_names=names).select(*CHUNK_COLS)
        except Overtaken:
            continue


def ingest_scrape_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text ingest without a ledger: every run appends every file's chunks."""
    store = seeded_store(spark, folder, with_ledger=False)
    return ingest_scrape_text_into(store, read_table(spark, folder, "scrape_lines"))


def ingest_scrape_text_once(spark: SparkSession, folder: str) -> DataFrame:
    """Text ingest that records uris in the ledger and skips those already there."""
    store = seeded_store(spark, folder)
    return ingest_scrape_text_into(store, read_table(spark, folder, "scrape_lines"), use_ledger=True)


def ingest_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Manual and text routes in one batch: the bag union of their chunks."""
    store = seeded_store(spark, folder)
    known = ledger_names(store.read("ledger"))
    m_chunks, m_names, m_errors = manual_batch(read_table(spark, folder, "manual_files"), known)
    both = m_chunks.unionByName(scrape_chunks(read_table(spark, folder, "scrape_lines")))
    return commit_chunks(store, cut_lineage(both), "all", ledger_names=cut_lineage(m_names),
                         errors=cut_lineage(m_errors)).select(*CHUNK_COLS)


def append_document_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of the document table appended as one batch with dense new ids."""
    store = seeded_store(spark, folder, with_ledger=False)
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("string").alias("source"), "text")
    chunks = cut_lineage(explode_chunks(docs, ["source"], "text"))
    return commit_chunks(store, chunks, "documents").select("id", "source", "chunk_no", "text", "batch_id")


def rebuild_into(spark: SparkSession, parent: str, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Rebuild the store named by ``<parent>/CURRENT`` from the current files
    and scrape lines into a new store folder, then switch to it in one rename.
    A failed rebuild leaves the old store current; running again finishes it."""
    old = current_store(spark, parent)
    batch = 0 if old is None else old.last_claim()[0]
    name = f"gen-{batch + 1}-{uuid.uuid4().hex[:8]}"
    new = ChunkStore(spark, f"{parent.rstrip('/')}/{name}")
    new.start_after(batch, 0)
    m_chunks, m_names, m_errors = manual_batch(current_versions(files), spark.createDataFrame([], "file_name string"))
    # In order, so that ids follow source and chunk number.
    both = m_chunks.unionByName(scrape_chunks(lines)).repartitionByRange("source", "chunk_no").sortWithinPartitions("source", "chunk_no")
    commit_chunks(new, cut_lineage(both), "rebuild", ledger_names=m_names, errors=m_errors)
    return switch_store(spark, parent, name).read("chunks").select(*CHUNK_COLS)


def rebuild_chunk_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the chunk table and ledger with a rebuild from the current sources."""
    parent = fresh_dir(spark, "stores")
    seed = ChunkStore(spark, f"{parent}/gen-0")
    seed.bootstrap(read_table(spark, folder, "chunk_store"), read_table(spark, folder, "file_ledger"))
    switch_store(spark, parent, "gen-0")
    return rebuild_into(spark, parent, read_table(spark, folder, "manual_files"), read_table(spark, folder, "scrape_lines"))


def ingest_text_files_into(store: ChunkStore, lines: DataFrame) -> DataFrame:
    """Append the chunks of whole text files (``uri, line_no, value`` as
    :func:`docsift.sources.scrape.read_text_lines` gives them) as one batch."""
    chunks = cut_lineage(chunk_lines(lines).withColumnRenamed("uri", "source"))
    return commit_chunks(store, chunks, "text-files").select(*CHUNK_COLS)
