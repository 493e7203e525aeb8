"""Shards on a ring with bounded loads."""

from __future__ import annotations

import zlib
from collections import defaultdict

from docsift.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, shard int, size string"


def test_balance_and_slots(spark):
    rows = [(None, None, 1, "x"), (None, "a", 1, "x"), (5, "é", 1, "x"), (5, "é", 1, "x")] + [(i, "t" * (i % 9), 1, "x") for i in range(700)]
    # A third of all rows have one id and one text.
    rows += [(9999, "same", 1, "x")] * 350
    got = assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    data = [(i, (t or "").encode()) for i, t, _, _ in rows]
    assert sorted((str(r.id), r.size, r.text_crc32) for r in got) == sorted((str(i), len(d) + 1, zlib.crc32(d)) for i, d in data)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_few_rows_move_when_a_shard_is_added(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'x' as text")
    eight = {r.id: r.shard for r in assign_shards(docs, shards=8).collect()}
    nine = {r.id: r.shard for r in assign_shards(docs, shards=9).collect()}
    moved = sum(eight[i] != nine[i] for i in eight) / len(eight)
    assert moved < 0.4  # dealing rows out in turn would move 8 of 9


def test_empty_and_tiny_tables(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [(r.slot, r.size) for r in assign_shards(spark.createDataFrame([(1, "a", 0, "")], SCHEMA)).collect()] == [(0, 2)]
