"""Chunking document tables and auditing the chunk table.

Chunking is the one step of ingest that needs Python: the recursive rule is
sequential within a text.  It runs as an Arrow-batched pandas UDF, and
``posexplode`` is applied to the UDF result in the same projection so the
chunker is evaluated once per text.  Document tables are repartitioned first
because a small Parquet file can hold all rows in one row group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from docsift.functions.chunking import DEFAULT_OVERLAP, DEFAULT_SIZE, LineChunks, chunk_array, split_text
from docsift.functions.text import BLANK
from docsift.io import ship_package

# Lines cut into words at once.
LINES = 256


def _spread(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def explode_chunks(
    docs: DataFrame,
    key_cols: list[str],
    text_col: str = "text",
    size: int = DEFAULT_SIZE,
    overlap: int = DEFAULT_OVERLAP,
    partitions: int | None = None,
) -> DataFrame:
    """One row per kept chunk of each row: ``key_cols..., chunk_no, text``.
    NULL or blank texts give no rows."""
    spread = _spread(docs.select(*key_cols, text_col), key_cols, partitions)
    return spread.select(
        *key_cols,
        F.posexplode(chunk_array(F.col(text_col), size, overlap)).alias("chunk_no", "text"),
    ).withColumn("chunk_no", F.col("chunk_no").cast("int"))


def chunk_lines(lines: DataFrame, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> DataFrame:
    """``uri, chunk_no, text``: chunks of each file's lines (``uri, line_no, value``, without line feeds)
    joined by single spaces.  Lines stream through the chunker in order, so no file is ever held as a whole."""
    ship_package(lines.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri, chunks, number = None, None, 0
        for batch in batches:
            rows: list[tuple] = []

            def keep(texts: list[str]) -> None:
                nonlocal number
                rows.extend((uri, number + i, text) for i, text in enumerate(texts))
                number += len(texts)

            for name, group in groupby(zip(batch["uri"], batch["value"], strict=True), itemgetter(0)):
                if chunks is None or name != uri:
                    if chunks:
                        keep(chunks.end())
                    uri, chunks, number = name, LineChunks(size, overlap), 0
                while some := [value for _, value in islice(group, LINES)]:
                    keep(chunks.add(some))
            yield pd.DataFrame(rows, columns=["uri", "chunk_no", "text"])
        if chunks:
            yield pd.DataFrame([(uri, number + i, text) for i, text in enumerate(chunks.end())], columns=["uri", "chunk_no", "text"])

    values = lines.select("uri", "line_no", F.coalesce("value", F.lit("")).alias("value"))
    ordered = _spread(values, ["uri"], None).sortWithinPartitions("uri", "line_no").select("uri", "value")
    return ordered.mapInPandas(run, "uri string, chunk_no int, text string")


def chunk_documents(documents: DataFrame, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> DataFrame:
    """``doc_id, chunk_no, text`` for every document."""
    return explode_chunks(documents, ["doc_id"], "text", size, overlap)


def register_chunk_function(spark: SparkSession, name: str = "chunk_text",
                            size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> str:
    """Register the chunker as the SQL function ``name(text) -> array<string>``,
    one result per row computed from that row's text."""
    ship_package(spark)
    spark.udf.register(name, _sql_chunker(size, overlap))
    return name


def _sql_chunker(size: int, overlap: int):
    @pandas_udf("array<string>")
    def chunk_text(texts: pd.Series) -> pd.Series:
        return pd.Series([split_text(t, size, overlap) for t in texts])

    return chunk_text


def chunk_udf_sql(spark: SparkSession, documents: DataFrame, view: str = "documents") -> DataFrame:
    """``doc_id, chunks`` through SQL and the registered chunk function."""
    name = register_chunk_function(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents.select("doc_id", "text").repartition(n, "doc_id").createOrReplaceTempView(view)
    return spark.sql(f"SELECT doc_id, {name}(text) AS chunks FROM {view}")


def chunk_change_feed(chunks: DataFrame, since: int) -> DataFrame:
    """Rows inserted by batches after ``since``.  With the table partitioned by
    ``batch_id`` the filter prunes whole partitions."""
    return chunks.where(F.col("batch_id") > F.lit(since)).select(
        "id", "text", "source", "chunk_no", "batch_id", F.lit("insert").alias("change_type")
    )


def duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Texts stored two or more times, with copies, first id and distinct sources.

    Grouping by the text hash first keeps the shuffle key small; texts are
    compared exactly in the second grouping key so hash collisions cannot merge
    different texts.
    """
    keyed = chunks.select(F.xxhash64("text").alias("h"), "text", "id", "source")
    per_text = keyed.groupBy("h", "text").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.countDistinct("source").alias("sources")
    )
    return per_text.where(F.col("copies") >= 2).select("text", "copies", "first_id", "sources")


def chunk_store_audit(chunks: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Per source (NULL sources form one group): row count, longest text,
    texts over ``size``, blank texts, and gaps and repeats in ``chunk_no``."""
    per_no = chunks.where(F.col("chunk_no").isNotNull()).groupBy("source", "chunk_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    numbering = per_no.groupBy("source").agg(
        F.max("chunk_no").alias("max_no"),
        F.count(F.lit(1)).alias("distinct_no"),
        F.count(F.when(F.col("n") > 1, True)).alias("repeated_chunk_no"),
    )
    sizes = chunks.groupBy("source").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.max(F.length("text")).cast("int").alias("max_chars"),
        F.count(F.when(F.length("text") > size, True)).alias("over_size"),
        F.count(F.when(F.col("text").rlike(BLANK), True)).alias("blank"),
    )
    joined = sizes.join(numbering, sizes["source"].eqNullSafe(numbering["source"]), "left").drop(numbering["source"])
    missing = F.when(F.col("max_no").isNull(), F.lit(0)).otherwise(
        F.greatest(F.col("max_no") + 1 - F.col("distinct_no"), F.lit(0))
    )
    return joined.select(
        "source", "chunks", "max_chars", "over_size", "blank",
        missing.cast("bigint").alias("missing_chunk_no"),
        F.coalesce("repeated_chunk_no", F.lit(0)).cast("bigint").alias("repeated_chunk_no"),
    )


# Reference SQL (DuckDB dialect, tables as views) for the chunk-table reports;
# the tests compare the DataFrame operators with it.
CHUNK_CHANGE_FEED_SQL = """
SELECT id, text, source, chunk_no, batch_id, 'insert' AS change_type FROM chunk_store WHERE batch_id > 0
"""

DUPLICATE_CHUNKS_SQL = """
SELECT text, count(*) AS copies, min(id) AS first_id, count(DISTINCT source) AS sources
FROM chunk_store GROUP BY text HAVING count(*) >= 2
"""

CHUNK_STORE_AUDIT_SQL = r"""
WITH n AS (SELECT source, chunk_no, count(*) AS c FROM chunk_store WHERE chunk_no IS NOT NULL GROUP BY ALL),
nums AS (SELECT source, max(chunk_no) AS max_no, count(*) AS distinct_no, count(*) FILTER (WHERE c > 1) AS rep
         FROM n GROUP BY source),
s AS (SELECT source, count(*) AS chunks, CAST(max(length(text)) AS INTEGER) AS max_chars,
             count(*) FILTER (WHERE length(text) > 1000) AS over_size,
             count(*) FILTER (WHERE regexp_full_match(text, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS blank
      FROM chunk_store GROUP BY source)
SELECT s.source, chunks, max_chars, over_size, blank,
       CASE WHEN max_no IS NULL THEN 0 ELSE greatest(max_no + 1 - distinct_no, 0) END AS missing_chunk_no,
       coalesce(rep, 0) AS repeated_chunk_no
FROM s LEFT JOIN nums ON s.source IS NOT DISTINCT FROM nums.source
"""
