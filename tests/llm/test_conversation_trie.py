"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from docsift.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string, rank string"


def brute_force(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[c][0] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = leaves, own + sum(below[c][1] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below[node], digest))
    return rows


def built_conversations(seed):
    """Made-up chats: shared starts, many equal ones, a common first turn and a very long one."""
    rng = random.Random(seed)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "é", "", "yes", "日本"]))
    chats = {c: [say() for _ in range(rng.randint(1, 6))] for c in range(0, 240, 2)}
    chats |= {c: [("user", "the same")] * 3 for c in range(1, 120, 2)}
    chats |= {c: [("user", "common start"), say(), say()] for c in range(121, 239, 2)}
    chats[500] = [say() for _ in range(400)]
    chats[7] = chats[500][:300] + [("user", "another end")]
    chats[501] = chats[500]
    return chats


@pytest.mark.parametrize("seed,parts", [(0, "8"), (1, "13"), (2, "1")])
def test_matches_plain_trie(spark, seed, parts):
    chats = built_conversations(seed)
    rows = [(c, None if t == 0 else t, r or None, x or None, 1, "x", "y") for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 1, "user", "in no conversation", 1, "x", "y")]
    random.Random(seed).shuffle(rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        silent = spark.createDataFrame([(900,), (901,), (0,), (None,)], "conv_id long")
        found = prefix_trie(spark.createDataFrame(rows, SCHEMA), silent).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = brute_force(chats | {900: [], 901: []})
    assert len(found) == len(want)
    assert set(map(tuple, found)) == want


def test_repeated_turns_all_count(spark):
    rows = [(1, 0, "user", "a", 1, "", "")] * 2 + [(2, 0, "user", "a", 1, "", "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert set(map(tuple, found)) == brute_force({1: [("user", "a")] * 2, 2: [("user", "a")]})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
