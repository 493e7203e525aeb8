"""The manual folder: listing, ledger comparison and PDF text extraction.

A folder listing is a DataFrame in the layout of Spark's ``binaryFile`` source
(``path, modificationTime, length, content``), whether it comes from
:func:`read_folder` or from a table that stores such a listing.  File names are
the part of ``path`` after its last ``/``, never URL-decoded, trimmed or
case-folded, and are compared with the ledger exactly.

Extraction runs in ``mapInPandas`` over files spread by a hash of their path, so
every executor parses its own share and a file that cannot be read becomes one
error row instead of failing the job.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.functions.pdf import PdfError, check_pdf, extract_pages
from docsift.io import ship_package

Extractor = Callable[[bytes], list]


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List one folder (no recursion, no extension filter) as a binary file
    listing.  Spark's file source skips zero-length files and names starting
    with ``_`` or ``.``; tables of listings keep them."""
    return spark.read.format("binaryFile").load(folder)


def file_name(path: Column | str) -> Column:
    """The part of a path after its last ``/`` (the whole path without one)."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(col, "/", -1)


def list_manual_files(files: DataFrame) -> DataFrame:
    """One row per listed file version: path, modificationTime, file_name, length."""
    return files.select("path", "modificationTime", file_name("path").alias("file_name"), "length")


def ledger_names(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL names of a ledger (one partial-aggregated shuffle)."""
    return ledger.select("file_name").where(F.col("file_name").isNotNull()).distinct()


def new_manual_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Names in the folder that equal no ledger name, with their number of
    versions and first ``modificationTime``.  The anti join is on names only,
    so the file contents are never shuffled."""
    listed = files.select(file_name("path").alias("file_name"), "modificationTime")
    fresh = listed.join(ledger_names(ledger), "file_name", "left_anti")
    return fresh.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("versions"), F.min("modificationTime").alias("first_seen")
    )


def ledger_reconcile(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Status of every name in the folder or the ledger: ``ingested``,
    ``pending`` (folder only) or ``missing`` (ledger only), with row counts."""
    in_folder = files.groupBy(file_name("path").alias("file_name")).agg(F.count(F.lit(1)).alias("file_rows"))
    in_ledger = ledger.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("ledger_rows")
    )
    both = in_folder.join(in_ledger, "file_name", "full_outer")
    status = (
        F.when(F.col("file_rows").isNotNull() & F.col("ledger_rows").isNotNull(), "ingested")
        .when(F.col("file_rows").isNotNull(), "pending")
        .otherwise("missing")
    )
    return both.select(
        "file_name",
        status.alias("status"),
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce("file_rows", F.lit(0)).cast("bigint").alias("file_rows"),
    )


def _read_pdf(data, extractor: Extractor) -> tuple[list | None, str | None]:
    """(page texts, None) or (None, reason)."""
    reason = check_pdf(data)
    if reason is not None:
        return None, reason
    try:
        pages = extractor(bytes(data))
    except Exception:  # malformed files break parsers in every way; each becomes an error row
        return None, "unparseable"
    return [p if p is not None else "" for p in pages], None


PAGES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])

DOCS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _spread(files: DataFrame, partitions: int | None) -> DataFrame:
    """Hash-spread file rows so parsing is balanced across tasks: one row group
    of a listing table can otherwise hold every file."""
    spark = files.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "modificationTime", "content").repartition(n, "path", "modificationTime")


def pdf_page_text(files: DataFrame, extractor: Extractor = extract_pages, partitions: int | None = None) -> DataFrame:
    """One row per page of each readable PDF (``page_no`` from 1, ``error``
    NULL), and one row with NULL ``page_no`` and ``text`` and the reason as
    ``error`` for each file that cannot be read."""

    def pages(batches):
        for pdf in batches:
            out = {k: [] for k in PAGES_SCHEMA.fieldNames()}
            for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                texts, reason = _read_pdf(content, extractor)
                rows = [(None, None, reason)] if texts is None else [
                    (i + 1, t, None) for i, t in enumerate(texts)
                ]
                for page_no, text, err in rows:
                    out["path"].append(path)
                    out["modificationTime"].append(mtime)
                    out["page_no"].append(page_no)
                    out["text"].append(text)
                    out["error"].append(err)
            frame = pd.DataFrame(out)
            frame["page_no"] = frame["page_no"].astype("Int32")
            yield frame

    return _spread(files, partitions).mapInPandas(pages, PAGES_SCHEMA)


def pdf_documents(files: DataFrame, extractor: Extractor = extract_pages, partitions: int | None = None) -> DataFrame:
    """One row per file: the document text (each page preceded by ``\\n``) or
    the reason it cannot be read.  Pages are joined inside the parsing task, so
    assembling documents needs no shuffle of page texts."""

    def docs(batches):
        for pdf in batches:
            out = {k: [] for k in DOCS_SCHEMA.fieldNames()}
            for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                texts, reason = _read_pdf(content, extractor)
                out["path"].append(path)
                out["modificationTime"].append(mtime)
                out["page_count"].append(None if texts is None else len(texts))
                out["text"].append(None if texts is None else "".join("\n" + t for t in texts))
                out["error"].append(reason)
            frame = pd.DataFrame(out)
            frame["page_count"] = frame["page_count"].astype("Int32")
            yield frame

    return _spread(files, partitions).mapInPandas(docs, DOCS_SCHEMA)


def manual_text_assembly(files: DataFrame, extractor: Extractor = extract_pages) -> DataFrame:
    """``path, modificationTime, text`` of every readable file."""
    return pdf_documents(files, extractor).where(F.col("error").isNull()).select("path", "modificationTime", "text")


def manual_ingest_errors(files: DataFrame, extractor: Extractor = extract_pages) -> DataFrame:
    """Quarantine report: files that are not readable PDFs, with the reason
    (``empty``, ``not_pdf``, ``truncated`` or ``unparseable``)."""
    errors = pdf_documents(files, extractor).where(F.col("error").isNotNull())
    meta = files.select("path", "modificationTime", "length")
    return errors.join(meta, ["path", "modificationTime"]).select(
        "path", file_name("path").alias("file_name"), "modificationTime", "length", F.col("error").alias("reason")
    )


def current_versions(files: DataFrame) -> DataFrame:
    """The latest version (greatest ``modificationTime``, then greatest content) of each path."""
    latest = Window.partitionBy("path").orderBy(F.col("modificationTime").desc(), F.col("content").desc())
    return files.withColumn("_v", F.row_number().over(latest)).where(F.col("_v") == 1).drop("_v")


def stale_manual_chunks(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Manual sources of the chunk table whose file changed after ingest
    (``overwritten``), left the folder (``gone``) or is ``current``."""
    manual = chunks.where(F.col("source").isNotNull() & ~F.col("source").contains("/"))
    per_source = manual.groupBy("source").agg(
        F.count(F.lit(1)).alias("chunks"), F.max("ingested_at").alias("last_ingested")
    )
    per_name = files.groupBy(file_name("path").alias("source")).agg(F.max("modificationTime").alias("last_modified"))
    joined = per_source.join(per_name, "source", "left")
    status = (
        F.when(F.col("last_modified").isNull(), "gone")
        .when(F.col("last_modified") > F.col("last_ingested"), "overwritten")
        .otherwise("current")
    )
    return joined.select("source", "chunks", "last_ingested", "last_modified", status.alias("status"))


# Reference SQL (DuckDB dialect, tables as views) for the listing and ledger
# operators; the tests compare the DataFrame operators with it.
LIST_MANUAL_FILES_SQL = """
SELECT path, modificationTime, regexp_extract(path, '[^/]*$') AS file_name, length FROM manual_files
"""

NEW_MANUAL_FILES_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS file_name, count(*) AS versions, min(modificationTime) AS first_seen
FROM manual_files
WHERE regexp_extract(path, '[^/]*$') NOT IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)
GROUP BY 1
"""

LEDGER_RECONCILE_SQL = """
WITH f AS (SELECT regexp_extract(path, '[^/]*$') AS file_name, count(*) AS file_rows FROM manual_files GROUP BY 1),
l AS (SELECT file_name, count(*) AS ledger_rows FROM file_ledger WHERE file_name IS NOT NULL GROUP BY 1)
SELECT coalesce(f.file_name, l.file_name) AS file_name,
       CASE WHEN f.file_rows IS NOT NULL AND l.ledger_rows IS NOT NULL THEN 'ingested'
            WHEN f.file_rows IS NOT NULL THEN 'pending' ELSE 'missing' END AS status,
       coalesce(l.ledger_rows, 0) AS ledger_rows, coalesce(f.file_rows, 0) AS file_rows
FROM f FULL OUTER JOIN l ON f.file_name = l.file_name
"""

STALE_MANUAL_CHUNKS_SQL = """
WITH c AS (SELECT source, count(*) AS chunks, max(ingested_at) AS last_ingested FROM chunk_store
           WHERE source IS NOT NULL AND NOT contains(source, '/') GROUP BY source),
f AS (SELECT regexp_extract(path, '[^/]*$') AS source, max(modificationTime) AS last_modified FROM manual_files GROUP BY 1)
SELECT c.source, chunks, last_ingested, last_modified,
       CASE WHEN last_modified IS NULL THEN 'gone' WHEN last_modified > last_ingested THEN 'overwritten'
            ELSE 'current' END AS status
FROM c LEFT JOIN f ON c.source = f.source
"""


FAULT_CODE = r"\b([A-Z]{1,2}[0-9]{2,3})\b"
FAULT_LINE = r"(?m)^([A-Z]{1,2}[0-9]{2,3})[ \t]"


def fault_code_coverage(questions: DataFrame, files: DataFrame, extractor: Extractor = extract_pages) -> DataFrame:
    """Per fault code asked about in valid questions: distinct askers and the
    number of current manuals that explain it on a fault-code line, so codes
    that no manual covers stand out.  Both sides are aggregated before the
    join, so a code asked by one hot session is one row."""
    from docsift.functions.text import guard_error
    from docsift.operators.questions import distinct_questions

    valid = distinct_questions(questions).where(guard_error(F.col("query")).isNull())
    asked = valid.select("query_id", F.explode(F.array_distinct(F.regexp_extract_all("query", F.lit(FAULT_CODE), 1))).alias("code"))
    per_code = asked.groupBy("code").agg(F.count(F.lit(1)).alias("asks"))
    docs = pdf_documents(current_versions(files), extractor).where(F.col("error").isNull())
    explained = docs.select(file_name("path").alias("file_name"),
                            F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(FAULT_LINE), 1))).alias("code"))
    per_manual = explained.groupBy("code").agg(F.countDistinct("file_name").alias("manuals"))
    joined = per_code.join(per_manual, "code", "left")
    return joined.select("code", "asks", F.coalesce("manuals", F.lit(0)).cast("bigint").alias("manuals"),
                         (F.coalesce("manuals", F.lit(0)) > 0).alias("covered"))
