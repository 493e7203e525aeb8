"""Encoding through distinct words against the tokenizer on whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

from tokenizers import Tokenizer

from docsift.llm.bpe import encode_decode, token_report, tokenizer_definition

TEXTS = [
    None, "", " \n", "Hello, World! It's the cat's 3rd day; we'll see 12.5%", "ΟΔΟΣ ΣΟΦΙΑΣ", "İstanbul été Straße",
    "a<|endoftext|>b <|startoftext|>", "''s ??'t x'RE", "日本語 のテスト 123", "emoji 😀😀 ‍\u0007", "word " * 3000, "a b c\x85d\x1ce", "<|endoftext",
    "İµſ ŉ ǅ ß K", "Hello, World!",
    "<|ENDOFTEXT|> A", "x\x1c\x1dy z\x1f", "a\u2003b\u3000c\u200bd", " \u0301e e\u0301 E\u0301", "ΟΔΟΣ. ΣΑΣ'Σ", "1½²ª_b",
]


def test_matches_tokenizer(spark):
    definition = tokenizer_definition()
    whole = Tokenizer.from_str(definition)
    want = Counter()
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        want[i, len(ids), " ".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False)] += 1
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int").repartition(3)
    for size in (40, 1_000_000):
        got = encode_decode(docs, definition, block_chars=size).collect()
        assert Counter(map(tuple, got)) == want


def test_file_delivered_twice(spark, tmp_path):
    definition = tokenizer_definition()
    whole = Tokenizer.from_str(definition)
    texts = ["hello big world of words", "hello hello", "another of the words"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/once")
    found = encode_decode(spark.read.parquet(f"{tmp_path}/once", f"{tmp_path}/once"), definition).collect()
    want = [(i, " ".join(map(str, whole.encode(t, add_special_tokens=False).ids))) for i, t in enumerate(texts)]
    assert Counter((r.id, r.token_ids) for r in found) == Counter(want * 2)


def test_report(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    whole = Tokenizer.from_str(tokenizer_definition())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        want.add((i, len(ids), sha(" ".join(map(str, ids))), sha(whole.decode(ids, skip_special_tokens=False))))
    assert set(map(tuple, token_report(spark, str(tmp_path)).collect())) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_decode(docs, tokenizer_definition()).count() == 0
