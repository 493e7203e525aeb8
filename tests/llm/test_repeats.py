"""Repeat removal against brute force over small built texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from docsift.llm import path_dedup, suffix_dedup
from docsift.llm.textscan import PrefixHash

SCHEMA = "doc_id long, text string, first int, anchor string"


def covered(parts, length):
    """Which symbols of each sequence lie in a window that starts more than once."""
    seen = Counter(tuple(p[i : i + length]) for p in parts for i in range(len(p) - length + 1))
    masks = []
    for p in parts:
        mask = [False] * len(p)
        for i in range(len(p) - length + 1):
            if seen[tuple(p[i : i + length])] > 1:
                mask[i : i + length] = [True] * length
        masks.append(mask)
    return masks


def built_texts(seed, alphabet):
    """Made-up texts that share pieces of a few sources, with odd rows added."""
    rng = random.Random(seed)
    sources = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 400))) for _ in range(12)]
    texts = [None, "", "x", " \n", "ab" * 60, "a" * 90, "a b " * 40]
    for _ in range(60):
        text = ""
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(sources)
            at = rng.randrange(len(source))
            text += source[at : at + rng.randint(1, 160)] + "".join(rng.choice("abc ") for _ in range(rng.choice([0, 0, 40])))
        texts.append(text)
    return [*texts, texts[9]]


def table(spark, texts):
    # One id for two texts, a NULL id and a repeated row; the other columns are ignored.
    ids = [None, 7, 7, *range(100, 97 + len(texts))]
    rows = [(i, t, 1, "x") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(5), [*texts, texts[-1]], [*ids, ids[-1]]


@pytest.mark.parametrize("seed,length,most", [(0, 25, 2048), (1, 50, 2048), (2, 8, 3), (3, 25, 1)])
def test_repeated_bytes(spark, monkeypatch, seed, length, most):
    monkeypatch.setattr(suffix_dedup, "SORT_PATHS", most)
    docs, texts, ids = table(spark, built_texts(seed, "abé "))
    data = [(t or "").encode() for t in texts]
    want = Counter()
    for i, d, mask in zip(ids, data, covered(data, length), strict=True):
        spans = len(re.findall("1+", "".join("01"[m] for m in mask)))
        want[i, len(d), sum(mask), spans, bytes(b for b, m in zip(d, mask, strict=True) if not m)] += 1
    got = suffix_dedup.remove_repeated_bytes(docs, length=length).collect()
    assert Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


@pytest.mark.parametrize("seed,length", [(0, 12), (1, 5), (2, 3), (3, 2)])
def test_repeated_words(spark, seed, length):
    docs, texts, ids = table(spark, built_texts(seed, "ab\t \n c"))
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    want = Counter()
    for i, w, mask in zip(ids, split, covered(split, length), strict=True):
        want[i, len(w), sum(mask), " ".join(x for x, m in zip(w, mask, strict=True) if not m)] += 1
    got = path_dedup.remove_repeated_words(docs, length=length).collect()
    assert Counter((r.id, r.n_words, r.n_removed, r.kept) for r in got) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeated_bytes(docs).count() == 0
    assert path_dedup.remove_repeated_words(docs).count() == 0


def test_suffixes_are_sorted_inside_their_buckets(monkeypatch):
    searched = []
    search = suffix_dedup.common_extension
    monkeypatch.setattr(suffix_dedup, "common_extension", lambda h, a, b, n: searched.extend(zip(a, b, strict=True)) or search(h, a, b, n))
    rng = np.random.default_rng(5)
    # Every text of 40 bytes comes three times.
    data = np.tile(rng.integers(97, 99, 40 * 50).astype(np.uint8), 3)
    start, length = np.arange(0, len(data), 40), 40
    bucket = rng.permutation(np.arange(len(start)) % 7)
    text = [data[s : s + length].tobytes() for s in start]
    order = suffix_dedup.sort_suffixes(data, PrefixHash(data), start, bucket, length)
    assert sorted(order) == list(range(len(start)))
    assert [(bucket[i], text[i]) for i in order] == sorted(zip(bucket, text, strict=True))
    # Equal texts are told by one hash; only different ones are searched for their first difference.
    assert searched and all(text[a // 40] != text[b // 40] for a, b in searched)
