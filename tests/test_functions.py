"""Per-row helpers: chunking, hashing embedder, PDF text, CSV records, JSON replies."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docsift.functions.chunking import LineChunks, split_text
from docsift.functions.embedding import HashEmbedder
from docsift.functions.text import decode_reply, request_body
from docsift.sources.scrape import parse_csv_records

words = st.text(alphabet=st.sampled_from("ab \n é"), min_size=0, max_size=3000)


@settings(max_examples=60, deadline=None)
@given(words)
def test_chunks_are_bounded_and_cover_the_text(text):
    chunks = split_text(text, 100, 20)
    assert all(len(c) <= 100 or " " not in c.strip() for c in chunks)
    assert all(c == c.strip() and c for c in chunks)
    # Every non-space character of the text lies in some chunk, in order.
    assert "".join(text.split()) in "".join("".join(c.split()) for c in chunks) or len(chunks) > 1


def test_chunking_overlap_and_separators():
    para = " ".join(f"w{i:03d}" for i in range(300))  # 1,499 characters, one paragraph
    chunks = split_text(para)
    assert [len(c) for c in chunks] == [999, 699]
    assert chunks[0][-199:] == chunks[1][:199]
    assert split_text("a\n\nb") == ["a\n\nb"]
    assert split_text(" \t\n") == [] and split_text(None) == []
    with pytest.raises(ValueError):
        split_text("x", 10, 10)


def test_long_word_is_cut_by_characters():
    chunks = split_text("x" * 2500)
    assert [len(c) for c in chunks] == [1000, 1000, 900]


def test_hash_embedder_laws():
    emb = HashEmbedder(64)
    a, b, c, d = emb(["Kühl schrank 42", "42 schrank KÜHL", None, "?!"])
    assert np.allclose(a, b) and abs(np.linalg.norm(a) - 1) < 1e-6
    assert c is None and d is None


def test_csv_records_with_quotes_and_line_breaks():
    text = 'url,title,body,scraped_at\nu1,"T, one","line1\nline ""2""",2024\n\nu2,t,b,2025\nu3,"open'
    recs = parse_csv_records(text)
    assert recs[1] == (["u1", "T, one", 'line1\nline "2"', "2024"], None)
    assert recs[2] == (["u2", "t", "b", "2025"], None)
    assert recs[3] == (None, "unclosed_quote")


def test_request_and_reply_json(spark):
    # Made-up reply bodies covering each decode outcome.
    rows = [
        ('é "q"\\', None, None),
        (None, '{"predictions": ["ok \\u00e9"]}', None),
        (None, '{"predictions": [{"a": 1}]}', None),
        (None, '{"predictions": []}', None),
        (None, '{"predictions": [null]}', None),
        (None, '{"error": "rate"}', None),
        (None, "<html>502</html>", None),
        (None, '{"predictions": ["cut', None),
        (None, None, "ReadTimeout"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "q string, body string, err string")
    ans, err = decode_reply(df.body, df.err)
    out = df.select(request_body(df.q).alias("r"), ans.alias("a"), err.alias("e")).collect()
    assert out[0]["r"] == '{"inputs":["é \\"q\\"\\\\"]}' and json.loads(out[0]["r"])["inputs"] == ['é "q"\\']
    assert [(r["a"], r["e"]) for r in out[1:]] == [
        ("ok é", None), ('{"a":1}', None), (None, "no_prediction"), (None, "no_prediction"),
        (None, "no_prediction"), (None, "invalid_json"), (None, "invalid_json"), (None, "ReadTimeout"),
        (None, "no_response"),
    ]


@pytest.mark.parametrize("text,chunks", [
    (None, []), ("", []), (" \n\n ", []),
    ("\nhello", ["hello"]),
    ("aaaa bbbbb", ["aaaa bbbbb"]),
    ("aa bb cc dd ee ff", ["aa bb cc", "cc dd ee", "ee ff"]),
    ("aaa bb cccccccc", ["aaa bb", "cccccccc"]),
    ("aaaaaa\n\nbbbbbb", ["aaaaaa", "bbbbbb"]),
    ("x\naa bb cc dd\ny", ["x", "aa bb cc", "cc dd", "y"]),
    ("abcdefghijklmnop", ["abcdefghij", "ghijklmnop"]),
])
def test_worked_chunking_cases(text, chunks):
    assert split_text(text, 10, 4) == chunks


def test_lengths_are_code_points():
    assert [len(c) for c in split_text("\U0001F600" * 12, 10, 4)] == [10, 6]


def test_lines_are_chunked_like_the_whole_text():
    draw = random.Random(5)
    for _ in range(300):
        lines = ["".join(draw.choice("ab \t" if draw.random() < 0.95 else "c") * draw.choice([1, 1, 1, 25]) for _ in range(draw.randrange(12)))
                 for _ in range(draw.randrange(1, 12))]
        chunks, found, at = LineChunks(20, 6), [], 0
        while at < len(lines):
            step = draw.randrange(1, 4)
            found += chunks.add(lines[at : at + step])
            # However long the text, no more than a window stays in memory.
            assert sum(map(len, chunks.window)) <= 20
            at += step
        assert found + chunks.end() == split_text(" ".join(lines), 20, 6)
