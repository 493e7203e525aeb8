"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from docsift.llm import jaccard_join
from docsift.llm.jaccard_join import near_duplicate_groups


def shingles(text, size):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)), key=str)


@pytest.mark.parametrize("seed,size,percent,rare,block", [(0, 3, 90, 16, 1 << 18), (1, 3, 90, 2, 500), (2, 5, 80, 2, 500), (3, 1, 90, 2, 1 << 18), (4, 5, 80, 16, 1 << 18)])
def test_groups(spark, monkeypatch, seed, size, percent, rare, block):
    monkeypatch.setattr(jaccard_join, "RARE", rare)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    quoted = [rng.choice(vocabulary) for _ in range(30)]
    texts = [None, "", " \t", "One", "one", "a B", "A b", "a b c", "é É"]
    for n in (8, 9, 10, 11, 12, 20, 33, 60, 150, 400):
        base = [rng.choice(vocabulary) for _ in range(n)]
        # Made-up chains of edits: each copy changes a little more than the one before it.
        for _ in range(12):
            texts.append(" ".join(base))
            if rng.random() < 0.7:
                base[rng.randrange(n)] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                base = [*base, rng.choice(vocabulary)]
    texts += [" ".join(quoted + [rng.choice(vocabulary) for _ in range(4)]) for _ in range(15)]
    # Common shingles in sets as small as 4 and 5.
    texts += ["one line of just eight words in all"] * 17 + ["one line of just eight words in all again"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [(None, texts[20]), (None, "alone here now"), (5, texts[40]), rows[3]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(4)
    got = near_duplicate_groups(docs, size=size, percent=percent).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id) for r in got), key=str) == brute(rows, size, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_matrix_and_tree(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_COLUMNS", 7)
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 40))) for _ in range(60)]
    sets += [np.delete(s, 0) for s in sets if len(s) > 1]
    near = jaccard_join._near(pa.array(sets, pa.list_(pa.int64())), 80)
    assert (near == [[100 * len({*a} & {*b}) >= 80 * len({*a} | {*b}) for b in sets] for a in sets]).all()
    a, b = jaccard_join._tree(near)
    assert near[a, b].all() and len(a) < len(sets)
    reach = near.copy()
    for _ in range(7):
        reach = reach @ reach
    tree = np.eye(len(sets), dtype=bool)
    tree[a, b] = tree[b, a] = True
    for _ in range(7):
        tree = tree @ tree
    assert (tree == reach).all()
