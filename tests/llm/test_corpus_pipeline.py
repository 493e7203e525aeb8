"""The cleaning stages one after another on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(5)

    def text(n):
        return " ".join("".join(rng.choices("bdfgklmnprstvz", k=2)) + rng.choice("aeiou") for _ in range(n))

    leaked, passage = text(30), text(150)
    rows = [(i, text(90)) for i in range(100)]
    rows += [(100, rows[3][1]), (101, rows[3][1] + " end"), (102, f"{text(80)}. {leaked}"), (103, passage + " " + text(200)), (104, text(200) + " é " + passage), (105, None), (106, "")]
    rows += [(i, text(40) + " you idiot " + text(40) + " stupid moron") for i in range(200, 240)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i >= 200)) for i, _ in rows if i not in (105, 230)], "doc_id long, quality int, toxic int")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", spark.createDataFrame([(1, leaked)], "item_id long, text string"))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    read = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, read, str(tmp_path)).dtypes == read.dtypes
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(left) == {*range(100), 103, 104, 105, 106}
    assert left[103].n_tokens < left[1].n_tokens * 200 / 90 * 1.3 and left[105].n_tokens == 0


def test_repeated_rows_keep_their_text(spark):
    rng = random.Random(6)
    long, short, edited, other = (" ".join(str(rng.randrange(10**6)) for _ in range(n)) for n in (150, 20, 150, 150))
    rows = [(1, long), (1, long), (2, short), (2, short), (3, edited), (3, edited + " end"), (3, other), (None, other[9:]), (4, None), (4, ""), (4, "")]
    rows += [(None, long[9:]), (None, edited[::-1]), (None, edited[::-1] + " end")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string").repartition(3)
    left = corpus_pipeline.repeated_strings(spark, corpus_pipeline.near_duplicates(spark, docs, ""), "")
    got = [(r.doc_id, (r.text or "").removesuffix(" end")) for r in left.collect()]
    assert sorted(got, key=str) == sorted([(1, long), (2, short), (3, edited), (3, other), (4, ""), (4, ""), (4, ""), (None, edited[::-1])], key=str)


def test_columns_named_like_keys_stay(spark, tmp_path):
    rng = random.Random(7)
    shared = "".join(rng.choice("日本語é\ufffd") for _ in range(200))
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(40)) for _ in range(4)]
    rows = [(0, texts[0]), (1, texts[1] + shared + "é"), (2, "\ufffd" + texts[2] + shared + "è"), (3, texts[3])]
    docs = spark.createDataFrame([(*r, f"a{r[0]}", f"b{r[0]}", f"c{r[0]}") for r in rows], "doc_id long, text string, _key string, row_key string, row_key_ string")
    spark.createDataFrame([(0, 1), (3, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "Paris")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
    # The last characters share a byte with each other and go as a whole; the replacement character is real.
    want = {0: texts[0], 1: texts[1], 2: "\ufffd" + texts[2], 3: texts[3]}
    assert {tuple(r) for r in docs.collect()} == {(i, t, f"a{i}", f"b{i}", f"c{i}") for i, t in want.items()}


def test_repeated_passages_of_fifty_words_go(spark):
    rng = random.Random(8)

    def text(n):
        return " ".join("".join(rng.choices("bdfgklmnprstvz", k=4)) + rng.choice("aeiou") for _ in range(n))

    passage, short = text(52), text(25)
    rows = [(1, f"{text(60)} | {passage} | {short}"), (2, f"{passage} | {text(60)}"), (3, f"{short} | {text(60)}")]
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()}
    assert len(passage) < 400 and not any(passage in t for t in left.values())
    assert all(len(left[i]) < len(t) - 300 for i, t in rows[:2]) and short in left[1] and left[3] == rows[2][1]
