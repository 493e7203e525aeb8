"""Fill-in-the-middle examples against a plain Python version, and back to the text."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np

from docsift.llm.infill import WideCharacters, fill_in_middle, infill_report, original_text

TEXTS = [None, "", "a", "word", "two words", "é", "日本語 abc😀def ß", "<P>", "x<M>y", "<S", "P>", "<", "a<P b<S c>", "\n\n", "ab1cd", "😀" * 9, "long text é " * 3000]


def example(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_matches_plain_version(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 12)] + [(None, "no id here", "x", 1), (5, "second five", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, draw1 int").repartition(4)
    found = fill_in_middle(docs).withColumn("back", original_text("output", "form")).collect()
    want = Counter((i, *example(i, t or ""), t or "") for i, t, *_ in rows)
    assert Counter(map(tuple, found)) == want
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_position_conversion():
    text = "aé日😀b" * 50
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in chars])
    assert (wide.to_bytes(chars) == in_bytes).all()
    assert (wide.to_chars(in_bytes) == chars).all()


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(i, *e[:4], sha(e[4]), sha(t or "")) for i, t in rows for e in [example(i, t or "")]}
    assert set(map(tuple, infill_report(spark, str(tmp_path)).collect())) == want
