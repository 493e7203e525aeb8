"""Finding licence notices in texts.

Texts that hold a licence word are cut into overlapping windows.  MinHash
bands over a window's word shingles retrieve the notices it may hold; the band
count makes missing one very unlikely.  Exact shingle containment then decides.
Everything runs as SQL expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import read_table
from docsift.llm.repeats import keyed_texts

SHINGLE = 5
CONTAINED = 0.8
# Public licence notices as they are put into texts.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
}
# Every notice loses more than a fifth of its shingles without these words.
MARKS = ("licens", "licenc", "charge", "binary")
# Window and step in words, and bands, for notices of up to so many words.  A notice lies
# whole in some window and makes up a quarter of its shingles or more, so 40 bands of one
# minimum each miss it once in 100,000 times.
CLASSES = ((6, 9, 4, 40), (12, 18, 6, 40), (24, 36, 12, 40))


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column) -> Column:
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))


def _bands(shingles: Column, bands: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda b: F.xxhash64(b, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, b)))))


def find_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_key, id, license, first_word, containment``: each licence that a document names, the
    window where it is found first, and the share of the notice's shingles there.

    NULL and empty texts name none.  Repeated rows are found once.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs, id_col, text_col)
    marked = texts.where(F.lower("text").rlike("|".join(MARKS))).withColumn("words", plain_words(F.col("text"))).drop("text")
    listed = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    notices = spark.createDataFrame(listed, "license string, notice string").withColumn("words", plain_words(F.col("notice")))
    found, shorter = None, 0
    for longest, window, step, bands in CLASSES:
        own = notices.where((F.size("words") > shorter) & (F.size("words") <= longest)).withColumn("own", _shingles(F.col("words")))
        own = F.broadcast(own.select("license", "own", F.explode(_bands(F.col("own"), bands)).alias("band")))
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE, F.lit(0)) + 1, F.lit(step))
        windows = marked.select("doc_key", "id", F.explode(F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice("words", i, window).alias("words")))).alias("w"))
        windows = windows.select("doc_key", "id", F.col("w.at").alias("first_word"), _shingles(F.col("w.words")).alias("shingles")).where("size(shingles) > 0")
        near = windows.withColumn("band", F.explode(_bands(F.col("shingles"), bands))).join(own, "band")
        share = F.size(F.array_intersect("shingles", "own")) / F.size("own")
        part = near.select("doc_key", "id", "license", "first_word", share.alias("containment")).where(F.col("containment") >= CONTAINED)
        found = part if found is None else found.unionByName(part)
        shorter = longest
    return found.groupBy("doc_key", "id", "license").agg(F.min("first_word").alias("first_word"), F.max("containment").alias("containment"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document."""
    found = find_licenses(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "license", "first_word", "containment")
