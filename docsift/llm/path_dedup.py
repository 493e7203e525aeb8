"""Removal of long word sequences that occur more than once in a corpus.

The corpus is a de Bruijn graph whose edges are its windows of ``length``
words.  Neighbouring edges that share their smallest k-gram form one path.  A
path that no occurrence of its anchor leaves does not branch, so it is kept
compact and counted as a whole; only branching paths are taken apart into
edges, which Spark counts and joins back into the repeated stretch of each
path.  The places that the paths came from turn them into spans of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import read_table
from docsift.llm import repeats
from docsift.llm.textscan import PrefixHash, minimizer_runs, mix, text_blocks, words

LENGTH = 35


def _scan(length: int):
    gram = max(1, length // 2)

    def scan(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        for row, data, offsets in text_blocks(texts):
            _, _, hashes, begins = words(data, offsets)
            if len(hashes) < length:
                continue
            anchor, first, last = minimizer_runs(mix(PrefixHash(hashes).all_of(gram)), begins, length, gram)
            path = PrefixHash(hashes, 1).of(first, last - first + length)
            doc = np.searchsorted(begins, first, "right") - 1
            yield row + doc, first - begins[doc], last - begins[doc], anchor, path

    return scan


def _edges(texts: DataFrame, paths: DataFrame, length: int) -> DataFrame:
    """``anchor, path, n, at, h0, h1``: every edge of the paths, named by two independent hashes."""
    wanted = paths.groupBy("doc_key").agg(F.collect_list(F.struct("anchor", "path", "n", "first", "last")).alias("runs"))
    names = ["anchor", "path", "n", "at", "h0", "h1"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.unpacked(batches):
            text, runs = batch.column(0), batch.column(1)
            for row, data, offsets in text_blocks(text):
                _, _, hashes, begins = words(data, offsets)
                part = runs.slice(row, len(offsets) - 1)
                base = np.repeat(begins[:-1], np.diff(part.offsets.to_numpy()))
                flat = part.flatten()
                first, last = (flat.field(c).to_numpy() for c in ("first", "last"))
                count = last - first + 1
                of = np.repeat(np.arange(len(count)), count)
                at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
                start = (base + first)[of] + at
                columns = [flat.field(c).to_numpy()[of] for c in names[:3]] + [at.astype(np.int32)]
                columns += [PrefixHash(hashes, which).of(start, length).view(np.int64) for which in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return repeats.join_texts(texts.select("doc_key", "text"), wanted).select("body", "runs").mapInArrow(
        run, "anchor long, path long, n long, at int, h0 long, h1 long"
    )


def _repeated_stretches(edges: DataFrame, length: int) -> DataFrame:
    """Join the repeated edges of each path.  All of them hold the path's anchor, so
    what they cover has no gap."""
    # Rows equal in id and text share a key and would give one path's edges twice.
    single = edges.groupBy("anchor", "path", "at").agg(F.first("n").alias("n"), F.first("h0").alias("h0"), F.first("h1").alias("h1"))
    again = single.groupBy("h0", "h1").agg(F.sum("n").alias("times")).where("times > 1").drop("times")
    return (
        single.join(again, ["h0", "h1"])
        .groupBy("anchor", "path")
        .agg(F.min("at").alias("skip"), (F.max("at") - F.min("at") + length).cast("int").alias("size"))
    )


def remove_repeated_words(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id, n_words, n_removed, kept`` for each row of ``docs``.

    Words are runs of anything but space and U+0009 to U+000D.  Every word
    covered by a sequence of ``length`` words that also starts anywhere else is
    removed; ``kept`` holds the others, joined by one space.  NULL texts have no
    words, and texts of fewer than ``length`` words are kept whole.  Repeated
    rows are separate documents.  An empty table gives an empty result.
    """
    texts = repeats.keyed_texts(docs, id_col, text_col)
    settled, branching, paths = repeats.shared_runs(repeats.scan_runs(texts, _scan(length)))
    found = _repeated_stretches(_edges(texts, paths, length), length)
    spans = repeats.covered_spans(settled, branching, found, length)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.unpacked(batches):
            ids, text, spans = batch.column(0), batch.column(1), batch.column(2)
            for row, data, offsets in text_blocks(text):
                start, end, _, begins = words(data, offsets)
                rows = len(offsets) - 1
                gone = repeats.covered(spans.slice(row, rows), begins)
                total = np.r_[0, np.cumsum(gone)]
                # Keep each word with the byte after it, which becomes the space.
                stop = np.minimum(end + 1, offsets[1:][np.searchsorted(offsets, start, "right") - 1])
                data = data.copy()
                data[end[stop > end]] = 32
                step = np.zeros(len(data) + 1, np.int8)
                np.add.at(step, start[~gone], 1)
                np.add.at(step, stop[~gone], -1)
                stays = np.cumsum(step[:-1], dtype=np.int8) > 0
                left = data[stays].tobytes()
                cuts = np.r_[0, np.cumsum(stays)][offsets].tolist()
                kept = pa.array([left[a:b].removesuffix(b" ") for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
                columns = [ids.slice(row, rows), np.diff(begins), total[begins[1:]] - total[begins[:-1]]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), kept.cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    joined = repeats.join_texts(texts, spans, "left").select("id", "body", "spans")
    return joined.mapInArrow(strip, f"id {kind}, n_words long, n_removed long, kept string")


def repeated_words_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated sequences of 35 words takes from each document and the
    SHA-256 of what is left."""
    docs = read_table(spark, folder, "documents")
    return remove_repeated_words(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
