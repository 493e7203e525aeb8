"""Finding the documents that contain a passage verbatim, without comparing
every passage with every document.

A passage's interior words (all white-space separated words but the first and
last, which may be cut mid-word) appear in any containing document as whole,
consecutive words.  So each passage is keyed by the hash of its first interior
word ``n``-gram, each document emits the hashes of its distinct word
``n``-grams, and only documents sharing the key are checked with an exact
substring test.  ``n`` is 3, or fewer for passages with fewer interior words;
a passage without interior words is checked against the documents sharing its
longest word as a substring.

The anchor table has one row per passage; Spark chooses how to join it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.io import write_once

SPLIT = r"\s+"
MAX_N = 3


def _gram(words: Column, start: Column, n: int) -> Column:
    return F.xxhash64(F.array_join(F.slice(words, start, n), " "))


def _parts(word: Column, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(word) - length + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(word, i, F.lit(length)))


def containing_documents(passages: DataFrame, documents: DataFrame, *, passage_id: str = "item_id",
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``passage_id, doc_id`` for every document whose text contains the passage's text."""
    words = F.split(F.col(text), SPLIT)
    p = passages.where(F.col(text).isNotNull() & (F.length(text) > 0)).select(
        passage_id, F.col(text).alias("_ptext"), words.alias("_w"))
    inner = F.slice(F.col("_w"), 2, F.greatest(F.size("_w") - 2, F.lit(0)))
    n = F.least(F.size(inner), F.lit(MAX_N))
    longest = F.array_max(F.transform(F.col("_w"), lambda w: F.struct(F.length(w).alias("l"), w.alias("w"))))["w"]
    anchors = p.select(
        passage_id, "_ptext",
        F.when(F.size(inner) > 0, n).otherwise(F.lit(0)).alias("_n"),
        F.when(F.size(inner) > 0, F.xxhash64(F.array_join(F.slice(inner, 1, n), " "))).alias("_key"),
        longest.alias("_longest"),
    )
    spark = passages.sparkSession
    sizes = sorted(r[0] for r in anchors.select("_n").distinct().collect())  # at most MAX_N + 1 values

    d = documents.where(F.col(text).isNotNull()).select(doc_id, F.col(text).alias("_dtext"), words.alias("_dw"))
    parts = []
    for size in sizes:
        a = anchors.where(F.col("_n") == size)
        if size > 0:
            idx = F.sequence(F.lit(1), F.greatest(F.size("_dw") - size + 1, F.lit(1)))
            keys = F.array_distinct(F.transform(idx, lambda i: _gram(F.col("_dw"), i, size)))
            dk = d.select(doc_id, F.explode(keys).alias("_key"))
            on = "_key"
        else:
            # No interior word: the longest word may lie inside a document word, so all parts
            # of document words that are as long as one of these words are keys.
            a = a.withColumn("_key", F.col("_longest"))
            lengths = sorted(r[0] for r in a.select(F.length("_longest")).distinct().collect())
            word = F.explode(F.array_distinct("_dw")).alias("_word")
            parts_of = [_parts(F.col("_word"), length) for length in lengths]
            dk = d.select(doc_id, word).select(doc_id, F.explode(F.flatten(F.array(*parts_of))).alias("_key"))
            on = "_key"
        cand = dk.join(a.select(passage_id, "_key"), on).select(passage_id, doc_id).distinct()
        parts.append(cand)
    if not parts:
        return spark.createDataFrame([], f"{passage_id} bigint, {doc_id} bigint")
    cands = parts[0]
    for extra in parts[1:]:
        cands = cands.unionByName(extra)
    # Read back from files, Spark knows how few candidates there are and need not shuffle the documents to check them.
    named = write_once(cands.join(p.select(passage_id, "_ptext"), passage_id), "passages")
    checked = named.join(d.select(doc_id, "_dtext"), doc_id)
    return checked.where(F.instr(F.col("_dtext"), F.col("_ptext")) > 0).select(passage_id, doc_id)
