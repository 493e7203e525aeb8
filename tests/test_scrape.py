"""Sliced CSV record parsing against a parse of each whole file."""

import duckdb
import pytest

from docsift.io import read_table
from docsift.sources.scrape import parse_csv_records, scrape_records


def whole_file_records(folder):
    rows = duckdb.sql(f"SELECT DISTINCT ON (uri, line_no) uri, line_no, value FROM '{folder}/scrape_lines.parquet'").fetchall()
    files = {}
    for uri, line_no, value in rows:
        files.setdefault(uri, []).append((line_no, value or ""))
    out = []
    for uri, lines in files.items():
        text = "\n".join(v for _, v in sorted(lines))
        for no, (fields, err) in enumerate(parse_csv_records(text)[1:], start=1):
            if err is None and len(fields) != 4:
                fields, err = None, "bad_field_count"
            out.append((uri, no, *(fields or [None] * 4), err))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale,parts", [("sf0.01", 23), ("sf0.01", 2), ("odd", 7)])
def test_sliced_parse_equals_whole_file_parse(spark, data_root, scale, parts):
    folder = f"{data_root}/{scale}"
    got = sorted((tuple(r) for r in scrape_records(read_table(spark, folder, "scrape_lines"), partitions=parts).collect()), key=repr)
    assert got == whole_file_records(folder)


def test_quoted_line_breaks_across_slices(spark):
    # Made-up file whose quoted body spans many lines, cut into many slices.
    body = ["u1,t,\"first"] + [f"line {i}, with \"\"quotes\"\"" for i in range(40)] + ["end\",2024", "", "u2,x,y,z", "u3,\"open"]
    rows = [("f", 1, "url,title,body,scraped_at")] + [("f", i + 2, v) for i, v in enumerate(body)]
    lines = spark.createDataFrame(rows, "uri string, line_no long, value string")
    got = [tuple(r) for r in scrape_records(lines, partitions=9).orderBy("record_no").collect()]
    assert [r[1] for r in got] == [1, 2, 3]
    assert got[0][4].startswith("first\nline 0, with \"quotes\"") and got[0][5] == "2024"
    assert got[1][2:] == ("u2", "x", "y", "z", None)
    assert got[2][-1] == "unclosed_quote"


def test_files_are_chunked_alike_with_and_without_line_feeds_in_values(spark):
    from docsift.functions.chunking import split_text
    from docsift.plans.ingest import scrape_chunks

    files = {"a": [f"word{i} " * 30 for i in range(40)], "b": ["one\n" + "two " * 300, None, "three"], "c": ["", " "], "d": ["x" * 2300]}
    rows = [(uri, no, value) for uri, values in files.items() for no, value in enumerate(values)]
    # Line 3 of file a was sent twice.
    got = scrape_chunks(spark.createDataFrame([*rows, rows[3]], "uri string, line_no long, value string")).collect()
    want = [(uri, no, text) for uri, values in files.items() for no, text in enumerate(split_text(" ".join(v or "" for v in values)))]
    assert sorted(tuple(r) for r in got) == sorted(want)
