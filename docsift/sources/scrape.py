"""Scraped-web CSV files read as text lines.

A line table has one row per ``(uri, line_no, value)``; resent stretches of a
file repeat rows, so lines are keyed by ``(uri, line_no)``.  Both readings of a
file need its lines in order, so each file becomes one group: the flat text
that the text ingest chunks (lines joined by one space) and, for a real CSV
reading, its records.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from docsift.io import ship_package
from docsift.operators.chunks import explode_chunks


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(uri, line_no)``."""
    return lines.dropDuplicates(["uri", "line_no"])


def scrape_file_text(lines: DataFrame, sep: str = " ") -> DataFrame:
    """``uri, text, line_count``: each file's lines in ``line_no`` order joined
    by ``sep``; an empty line leaves two separators."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    per_file = distinct_lines(lines).groupBy("uri").agg(ordered.alias("ls"), F.count(F.lit(1)).alias("line_count"))
    text = F.array_join(F.transform("ls", lambda x: F.coalesce(x["value"], F.lit(""))), sep)
    return per_file.select("uri", text.alias("text"), "line_count")


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``uri, text``: whole text files flattened as the text ingest does (line
    breaks ``\\n``, ``\\r\\n`` or ``\\r`` become one space; a final line break
    ends the last line)."""
    raw = spark.read.text(paths, wholetext=True).select(F.input_file_name().alias("uri"), "value")
    body = F.regexp_replace("value", r"(\r\n|\r|\n)\z", "")
    return raw.select("uri", F.regexp_replace(body, r"\r\n|\r|\n", " ").alias("text"))


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``uri, line_no, value``: the lines of text files; ``line_no`` gives their order, not their number."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return spark.read.text(paths).select(F.input_file_name().alias("uri"), place.alias("line_no"), "value")


RECORD_SCHEMA = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
    T.StructField("error", T.StringType()),
])


def parse_csv_records(text: str) -> list[tuple[list[str] | None, str | None]]:
    """Records of one CSV text: ``(fields, None)`` or ``(None, 'unclosed_quote')``
    for a record whose quote never closes.  Commas separate fields; a field
    starting with ``"`` runs to the next lone quote and ``""`` inside it is one
    quote; empty lines outside quotes are skipped."""
    records: list[tuple[list[str] | None, str | None]] = []
    fields: list[str] = []
    field: list[str] = []
    i, n = 0, len(text)
    at_field_start = True
    in_quotes = False
    record_has_content = False
    while i < n:
        c = text[i]
        if in_quotes:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                field.append(c)
            i += 1
            continue
        if c == '"' and at_field_start:
            in_quotes = True
            at_field_start = False
            record_has_content = True
        elif c == ",":
            fields.append("".join(field))
            field = []
            at_field_start = True
            record_has_content = True
        elif c == "\n":
            if record_has_content or field:
                fields.append("".join(field))
                records.append((fields, None))
            fields, field = [], []
            at_field_start = True
            record_has_content = False
        else:
            field.append(c)
            at_field_start = False
            record_has_content = True
        i += 1
    if in_quotes:
        records.append((None, "unclosed_quote"))
    elif record_has_content or field:
        fields.append("".join(field))
        records.append((fields, None))
    return records


def line_exit_state(line: str, in_quotes: bool) -> bool:
    """Whether a CSV parse is inside a quoted field after ``line`` and its line
    break, given whether it was inside one at the start of the line.  The rules
    are those of :func:`parse_csv_records`."""
    at_field_start = not in_quotes
    i, n = 0, len(line)
    while i < n:
        c = line[i]
        if in_quotes:
            if c == '"':
                if i + 1 < n and line[i + 1] == '"':
                    i += 2
                    continue
                in_quotes = False
            i += 1
            continue
        if c == '"' and at_field_start:
            in_quotes = True
            at_field_start = False
        else:
            at_field_start = c == ","
        i += 1
    return in_quotes


def _slice_transfer(pdf: pd.DataFrame) -> pd.DataFrame:
    """The exit state of a run of lines for both entry states."""
    pdf = pdf.sort_values("line_no")
    lines = ["" if v is None else v for v in pdf["value"]]
    out = []
    for entry in (False, True):
        state = entry
        for line in lines:
            state = line_exit_state(line, state)
        out.append(state)
    return pd.DataFrame({"_pid": [pdf["_pid"].iloc[0]], "uri": [pdf["uri"].iloc[0]],
                         "t_out": [out[0]], "t_in": [out[1]]})


def _slice_entries(pdf: pd.DataFrame) -> pd.DataFrame:
    """Entry state of each slice of one file, composing earlier slices in order."""
    pdf = pdf.sort_values("_pid")
    state, entries = False, []
    for t_out, t_in in zip(pdf["t_out"], pdf["t_in"]):
        entries.append(state)
        state = bool(t_in) if state else bool(t_out)
    return pd.DataFrame({"_pid": pdf["_pid"].to_numpy(), "uri": pdf["uri"].to_numpy(), "entry": entries})


def _record_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per line of a slice: the line number of the record it belongs to, as far
    as the slice shows (NULL before the slice's first record start)."""
    pdf = pdf.sort_values("line_no")
    state = bool(pdf["entry"].iloc[0])
    current, firsts = None, []
    for line_no, value in zip(pdf["line_no"], pdf["value"]):
        line = "" if value is None else value
        if not state and line:
            current = int(line_no)
        firsts.append(current)
        state = line_exit_state(line, state)
    return pd.DataFrame({"_pid": pdf["_pid"].to_numpy(), "uri": pdf["uri"].to_numpy(),
                         "line_no": pdf["line_no"].to_numpy(), "value": pdf["value"].to_numpy(),
                         "local_first": pd.array(firsts, dtype="Int64")})


def _parse_record(columns: int):
    @pandas_udf(T.StructType([T.StructField(f, T.StringType()) for f in ("url", "title", "body", "scraped_at", "error")]))
    def parse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            recs = parse_csv_records(text)
            fields, err = recs[-1] if recs else (None, "bad_field_count")
            if err is None and (len(recs) != 1 or len(fields) != columns):
                fields, err = None, "bad_field_count"
            rows.append(list(fields) + [None] if fields is not None else [None] * columns + [err])
        return pd.DataFrame(rows, columns=["url", "title", "body", "scraped_at", "error"])

    return parse


def scrape_records(lines: DataFrame, columns: int = 4, partitions: int | None = None) -> DataFrame:
    """One row per record after the header of each file, parsed as CSV.

    A file is never handled by one task as a whole.  Lines are range-partitioned
    by ``(uri, line_no)`` into slices; each slice's effect on the quote state is
    a function of its entry state (inside a quoted field or not), so the entry
    state of every slice follows from composing the earlier slices' functions
    (a table with one row per slice).  With it each slice marks the lines that
    start a record, a second per-slice table carries the last record start
    across slice borders, and the lines are grouped per record and parsed.
    Records are numbered with :func:`docsift.operators.ordering.number_within`.
    """
    from docsift.io import cut_lineage
    from docsift.operators.ordering import number_within

    spark = lines.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct_lines(lines).select("uri", "line_no", "value").repartitionByRange(n, "uri", "line_no")
    ranged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))
    slice_schema = "_pid int, uri string, t_out boolean, t_in boolean"
    transfers = ranged.groupBy("_pid", "uri").applyInPandas(_slice_transfer, slice_schema)
    entries = transfers.groupBy("uri").applyInPandas(_slice_entries, "_pid int, uri string, entry boolean")
    marked = ranged.join(entries, ["_pid", "uri"]).groupBy("_pid", "uri").applyInPandas(
        _record_starts, "_pid int, uri string, line_no long, value string, local_first long")
    marked = cut_lineage(marked)
    last = marked.groupBy("_pid", "uri").agg(F.max("local_first").alias("_last"))
    carry = last.withColumn("_carry", F.last("_last", ignorenulls=True).over(
        Window.partitionBy("uri").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    owned = marked.join(carry.select("_pid", "uri", "_carry"), ["_pid", "uri"]).select(
        "uri", "line_no", "value", F.coalesce("local_first", "_carry").alias("first_line"))
    owned = owned.where(F.col("first_line").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    records = owned.groupBy("uri", "first_line").agg(ordered.alias("ls")).select(
        "uri", "first_line",
        F.array_join(F.transform("ls", lambda x: F.coalesce(x["value"], F.lit(""))), "\n").alias("text"))
    numbered = number_within(records, "uri", ["first_line"], number_col="_rank")
    parsed = numbered.where(F.col("_rank") > 1).select(
        "uri", (F.col("_rank") - 1).cast("long").alias("record_no"), _parse_record(columns)(F.col("text")).alias("r"))
    return parsed.select("uri", "record_no", "r.url", "r.title", "r.body", "r.scraped_at", "r.error")


def chunk_scrape_records(lines: DataFrame) -> DataFrame:
    """Chunks of every well-formed record's body: ``uri, record_no, url, chunk_no, text``."""
    good = scrape_records(lines).where(F.col("error").isNull())
    return explode_chunks(good, ["uri", "record_no", "url"], "body")


# Reference SQL (DuckDB dialect, tables as views) for the flat file text; the
# tests compare :func:`scrape_file_text` with it.
SCRAPE_FILE_TEXT_SQL = """
SELECT uri, string_agg(coalesce(value, ''), ' ' ORDER BY line_no) AS text, count(*) AS line_count
FROM (SELECT DISTINCT ON (uri, line_no) uri, line_no, value FROM scrape_lines) GROUP BY uri
"""
