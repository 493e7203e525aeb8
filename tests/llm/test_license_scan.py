"""Licence notices planted at every position of made-up texts."""

from __future__ import annotations

import re

from docsift.llm.license_scan import CLASSES, CONTAINED, MARKS, NOTICES, SHINGLE, find_licenses


def words(text):
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def test_every_notice_needs_a_mark():
    for notice in (n for notices in NOTICES.values() for n in notices):
        parts = words(notice)
        assert SHINGLE <= len(parts) <= CLASSES[-1][0]
        shingles = {tuple(parts[i : i + SHINGLE]) for i in range(len(parts) - SHINGLE + 1)}
        unmarked = [s for s in shingles if not any(m in w for w in s for m in MARKS)]
        assert len(unmarked) < CONTAINED * len(shingles), notice


def test_notices_are_found_anywhere(spark):
    rows, want = [(1000, None), (1001, ""), (1002, "license"), (1003, "a license to use this text under other terms")], set()
    for license, notices in NOTICES.items():
        for notice in notices:
            for before in range(0, 14):
                want.add((len(rows), license))
                rows.append((len(rows), " ".join(f"w{i}" for i in range(before)) + f" {notice.upper() if before % 2 else notice}.\n" + "and more " * before))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string").repartition(4)
    assert {(r.id, r.license) for r in find_licenses(docs).collect()} == want
    assert find_licenses(docs.where("false")).count() == 0
