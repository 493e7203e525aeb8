"""Finding passages that occur more than once, without listing every window.

Every window of ``window`` symbols is assigned to its smallest k-gram, its
anchor.  Neighbouring windows with one anchor form a run, and the string that
a run spans is its path.  Equal windows have equal anchors, so only runs whose
anchor occurs twice can hold a repeat, and a path that occurs twice makes all
its windows repeats.  What remains, anchors followed by several different
paths, is small; each distinct path is settled once and the answer is joined
back to every place where the path occurs.

All counts are partial aggregates and all lookups are joins that Spark may
split, so a passage in a third of all documents needs no special treatment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.io import fresh_dir
from docsift.llm.textscan import BLOCK_BYTES

RUN_SCHEMA = "doc_key long, first int, last int, anchor long, path long"


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_key, id, text``: rows equal in id and text share a key, so repeated
    ids and NULL ids are told apart by their texts."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.xxhash64(F.col(id_col), text).alias("doc_key"), F.col(id_col).alias("id"), text.alias("text"))


def with_row_key(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with the key of :func:`keyed_texts` in a column of its own, and that column's name."""
    name = "row_key"
    while name in docs.columns:
        name += "_"
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.withColumn(name, F.xxhash64("doc_id", text)), name


def join_texts(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` joined with ``found`` by ``doc_key``.  Texts cross the network compressed, as
    ``body`` in place of ``text``; :func:`unpacked` opens them again."""
    place = texts.columns.index("text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            frames = pa.array([packer.compress(text.as_buffer()) for text in batch.column(place)], pa.binary())
            yield batch.set_column(place, "body", frames)

    fields = [T.StructField("body", T.BinaryType()) if f.name == "text" else f for f in texts.schema.fields]
    return texts.mapInArrow(pack, T.StructType(fields)).join(found, "doc_key", how)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with the compressed ``body`` opened as ``text``, cut so that long texts do not fill the memory."""
    opener = zstandard.ZstdDecompressor()
    for batch in batches:
        place = batch.schema.get_field_index("body")
        texts, size, first = [], 0, 0
        for row, frame in enumerate(batch.column(place)):
            texts.append(opener.decompress(frame.as_buffer()))
            size += len(texts[-1])
            if size >= BLOCK_BYTES or row + 1 == len(batch):
                opened = pa.array(texts, pa.large_binary()).cast(pa.large_string())
                yield batch.slice(first, row + 1 - first).set_column(place, "text", opened)
                texts, size, first = [], 0, row + 1


def scan_runs(texts: DataFrame, scan: Callable[[pa.Array], Iterator[tuple[np.ndarray, ...]]]) -> DataFrame:
    """Runs of every text; ``scan`` yields ``(row, first, last, anchor, path)`` arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, first, last, anchor, path in scan(batch.column(1)):
                columns = [keys[row], first.astype(np.int32), last.astype(np.int32), anchor.view(np.int64), path.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_key", "first", "last", "anchor", "path"])

    return texts.select("doc_key", "text").mapInArrow(run, RUN_SCHEMA)


def shared_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(settled, open, paths)``: runs whose only path occurs at least twice; runs whose
    anchor leads to several paths; and those paths, one row each with its count
    ``n`` and one place ``doc_key, first, last`` where it occurs."""
    anchors = (
        runs.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("branches"))
    )
    # Written once, as the texts are scanned anew for each use otherwise.
    path = fresh_dir(runs.sparkSession, "runs")
    runs.join(anchors, "anchor").write.option("compression", "zstd").parquet(path)
    shared = runs.sparkSession.read.parquet(path)
    branching = shared.where("branches").drop("branches")
    place = F.struct("doc_key", "first", "last")
    paths = branching.groupBy("anchor", "path").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    return shared.where("not branches"), branching, paths.select("anchor", "path", "n", "place.*")


def covered_spans(settled: DataFrame, branching: DataFrame, repeats: DataFrame, window: int) -> DataFrame:
    """``doc_key, spans``: the covered ranges ``(from, to)`` of each document, unmerged.

    ``repeats`` has ``anchor, path, skip, size``: the covered range of a path,
    from its start.
    """
    whole = settled.select("doc_key", F.col("first").alias("from"), (F.col("last") + window).alias("to"))
    start = F.col("first") + F.col("skip")
    partly = branching.join(repeats, ["anchor", "path"]).select(
        "doc_key", start.alias("from"), (start + F.col("size")).alias("to")
    )
    return whole.unionByName(partly).groupBy("doc_key").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def covered(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Mask of covered symbols for a block of documents whose symbols start at ``offsets``."""
    spans = spans.fill_null([]) if spans.null_count else spans
    counts = np.diff(spans.offsets.to_numpy())
    flat = spans.flatten()
    base = np.repeat(offsets[:-1], counts)
    step = np.zeros(int(offsets[-1]) + 1, np.int32)
    np.add.at(step, base + flat.field("from").to_numpy(), 1)
    np.add.at(step, base + flat.field("to").to_numpy(), -1)
    return np.cumsum(step[:-1]) > 0
