"""Removal of byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same document or another, is removed.  :mod:`docsift.llm.repeats`
narrows the corpus to places that can hold such strings; there, suffixes are
sorted and neighbours compared.  A comparison finds the common extension of
two suffixes by binary search over prefix hashes, so it takes a logarithmic
number of steps whatever the texts share, and a match is confirmed on the
bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import cut_lineage, read_table
from docsift.llm import repeats
from docsift.llm.textscan import PrefixHash, minimizer_runs, mix, text_blocks

LENGTH = 400
# Paths of one anchor that are sorted together; larger groups are counted by window hash instead.
SORT_PATHS = 2048
# Paths taken up at once for sorting; those of one anchor always stay together.
SORT_ROWS = 1024


def _gram(length: int) -> int:
    return max(1, length * 16 // 25)


def common_extension(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix, at most ``limit``, of the suffixes at ``a`` and ``b``."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), limit, np.int64)
    while len(low) and (low < high).any():
        middle = (low + high + 1) >> 1
        same = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, hashes: PrefixHash, start: np.ndarray, bucket: np.ndarray, limit: int) -> np.ndarray:
    """Order of the suffixes by bucket, then by their first ``limit`` bytes: a merge
    sort inside each bucket that merges all pairs of runs of a level at once."""

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; equal ones as ``ties`` says."""
        out = ties.copy()
        differ = np.flatnonzero(whole[a] != whole[b])
        x, y = start[a[differ]], start[b[differ]]
        common = common_extension(hashes, x, y, limit - 1)
        out[differ] = data[x + common] < data[y + common]
        return out

    whole = hashes.of(start, limit)
    order = np.argsort(bucket, kind="stable")
    edges = np.r_[np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order)]
    sizes = np.diff(edges)
    place, first, last = np.arange(len(order)), np.repeat(edges[:-1], sizes), np.repeat(edges[1:], sizes)
    width = 1
    while width < sizes.max(initial=0):
        base = first + (place - first) // (2 * width) * (2 * width)
        # A run without a right neighbour in its bucket stays.
        moving = np.flatnonzero(base + width < last)
        base, mine = base[moving], order[moving]
        cut = base + width
        in_left = moving < cut
        other = np.where(in_left, cut, base)
        low, high = other.copy(), np.where(in_left, np.minimum(cut + width, last[moving]), cut)
        live = np.arange(len(moving))
        while len(live):
            middle = (low[live] + high[live]) >> 1
            # The other run's equal suffixes go first for elements of the right run.
            ahead = before(order[middle], mine[live], ~in_left[live])
            low[live], high[live] = np.where(ahead, middle + 1, low[live]), np.where(ahead, high[live], middle)
            live = live[low[live] < high[live]]
        own = moving - np.where(in_left, base, cut)
        order[base + own + low - other] = mine
        width *= 2
    return order


def repeated_starts(data: np.ndarray, start: np.ndarray, bucket: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``length``-byte strings at ``start`` equal another one of their bucket."""
    found = np.zeros(len(start), bool)
    if len(start) < 2:
        return found
    hashes = PrefixHash(data)
    order = sort_suffixes(data, hashes, start, bucket, length)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(bucket[a] == bucket[b])
    near = near[hashes.of(start[a[near]], length) == hashes.of(start[b[near]], length)]
    rows = np.lib.stride_tricks.sliding_window_view(data, length)
    for part in np.array_split(near, len(near) // 4096 + 1):
        same = (rows[start[a[part]]] == rows[start[b[part]]]).all(axis=1)
        found[a[part[same]]] = found[b[part[same]]] = True
    return found


def _scan(length: int):
    gram = _gram(length)

    def scan(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        for row, data, offsets in text_blocks(texts):
            if len(data) < length:
                continue
            anchor, first, last = minimizer_runs(mix(PrefixHash(data).all_of(gram)), offsets, length, gram)
            path = PrefixHash(data, 1).of(first, last - first + length)
            doc = np.searchsorted(offsets, first, "right") - 1
            yield row + doc, first - offsets[doc], last - offsets[doc], anchor, path

    return scan


def _path_texts(texts: DataFrame, paths: DataFrame, length: int) -> DataFrame:
    """``paths`` with the bytes that each spans."""
    wanted = paths.groupBy("doc_key").agg(F.collect_list(F.struct("anchor", "path", "n", "siblings", "first", "last")).alias("runs"))
    one_each = repeats.join_texts(texts.select("doc_key", "text"), wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.unpacked(batches):
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer()
                runs = runs.values
                spans = zip(runs.field("first").to_pylist(), runs.field("last").to_pylist(), strict=True)
                pieces = pa.array([data[a : b + length].to_pybytes() for a, b in spans], pa.binary())
                yield pa.RecordBatch.from_arrays([runs.field(c) for c in ("anchor", "path", "n", "siblings")] + [pieces], ["anchor", "path", "n", "siblings", "piece"])

    # Rows equal in id and text would give the same pieces twice.
    return one_each.mapInArrow(cut, "anchor long, path long, n long, siblings long, piece binary").dropDuplicates(["anchor", "path"])


def _windows(pieces: pa.Array, anchors: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(bytes, window starts, piece of each window, distance to its anchor)``."""
    gram = _gram(length)
    offsets = np.r_[0, np.cumsum([len(p.as_buffer()) for p in pieces])]
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    counts = np.diff(offsets) - length + 1
    piece = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(piece)) - np.repeat(np.r_[0, np.cumsum(counts)[:-1]], counts) + offsets[:-1][piece]
    grams = mix(PrefixHash(data).all_of(gram))
    owner = np.searchsorted(offsets, np.arange(len(grams)), "right") - 1
    hit = np.flatnonzero(grams == anchors[owner].view(np.uint64))
    return data, start, piece, hit[np.searchsorted(hit, start)] - start


def _ranges(piece: np.ndarray, offset: np.ndarray, pieces: int, length: int) -> tuple[np.ndarray, ...]:
    """First and last repeated window of each piece as ``(piece, skip, size)``.  All windows
    of a piece hold its anchor, so what they cover has no gap."""
    low, high = np.full(pieces, np.iinfo(np.int64).max), np.full(pieces, -1)
    np.minimum.at(low, piece, offset)
    np.maximum.at(high, piece, offset)
    some = np.flatnonzero(high >= 0)
    return some, low[some].astype(np.int32), (high[some] - low[some] + length).astype(np.int32)


def _sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Covered range of each path, from suffix-sorting all paths of an anchor together."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        anchors = table.column("anchor").to_numpy()
        texts = table.column("piece").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        data, start, piece, distance = _windows(texts, anchors, length)
        group = np.unique(anchors, return_inverse=True)[1]
        again = repeated_starts(data, start, group[piece] * length + distance, length)
        again |= table.column("n").to_numpy()[piece] > 1
        first = np.r_[0, np.flatnonzero(np.diff(piece)) + 1]
        offset = start - start[first][piece]
        some, skip, size = _ranges(piece[again], offset[again], len(anchors), length)
        path = table.column("path").to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (anchors[some], path[some], skip, size)], ["anchor", "path", "skip", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        # Small parts, as every window of a path takes memory while it is sorted.
        for batch in (b.slice(at, SORT_ROWS) for b in batches for at in range(0, len(b), SORT_ROWS)):
            anchors = batch.column(0).to_numpy()
            # Everything before the last anchor of the batch is complete.
            cut = int(np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])[-1]) if len(anchors) else 0
            if cut or (held and len(anchors) and held[-1].column(0)[-1].as_py() != anchors[0]):
                yield settle(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held and sum(map(len, held)):
            yield settle(pa.Table.from_batches(held))

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, path long, skip int, size int")


def _counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """The same ranges for anchors with very many paths: every window becomes a row
    with two independent hashes, and Spark counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                anchors, path, n = (part.column(i).to_numpy() for i in (0, 1, 2))
                data, start, piece, _ = _windows(part.column(4), anchors, length)
                first = np.r_[0, np.flatnonzero(np.diff(piece)) + 1]
                hashes = [PrefixHash(data, which).of(start, length).view(np.int64) for which in (0, 1)]
                columns = [anchors[piece], path[piece], n[piece], (start - start[first][piece]).astype(np.int32), *hashes]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "path", "n", "at", "h0", "h1"])

    windows = pieces.mapInArrow(run, "anchor long, path long, n long, at int, h0 long, h1 long")
    again = windows.groupBy("h0", "h1").agg(F.sum("n").alias("times")).where("times > 1").drop("times")
    return (
        windows.join(again, ["h0", "h1"])
        .groupBy("anchor", "path")
        .agg(F.min("at").alias("skip"), (F.max("at") - F.min("at") + length).cast("int").alias("size"))
    )


def remove_repeated_bytes(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, whole_characters: bool = False
) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``.

    ``kept`` holds the remaining bytes in order; a cut may fall inside a
    character, which then goes as a whole if ``whole_characters`` is set.  NULL texts count as empty, and texts shorter than ``length``
    are kept whole.  Repeated rows are separate documents, so each loses what
    it shares with the other.  An empty table gives an empty result.
    """
    texts = repeats.keyed_texts(docs, id_col, text_col)
    settled, branching, paths = repeats.shared_runs(repeats.scan_runs(texts, _scan(length)))
    siblings = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("siblings"))
    pieces = cut_lineage(_path_texts(texts, paths.join(siblings, "anchor"), length))
    found = _sorted_repeats(pieces.where(F.col("siblings") <= SORT_PATHS), length).unionByName(
        _counted_repeats(pieces.where(F.col("siblings") > SORT_PATHS), length)
    )
    spans = repeats.covered_spans(settled, branching, found, length)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.unpacked(batches):
            ids, text, spans = batch.column(0), batch.column(1), batch.column(2)
            for row, data, offsets in text_blocks(text):
                rows = len(offsets) - 1
                gone = repeats.covered(spans.slice(row, rows), offsets)
                if whole_characters and len(data):
                    first = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.r_[first, len(data)]))
                total = np.r_[0, np.cumsum(gone)]
                removed = total[offsets[1:]] - total[offsets[:-1]]
                begins = gone & ~np.r_[False, gone[:-1]]
                edge = offsets[:-1][np.diff(offsets) > 0]
                begins[edge] = gone[edge]
                begun = np.r_[0, np.cumsum(begins)]
                left = data[~gone].tobytes()
                ends = offsets - total[offsets]
                kept = pa.array([left[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())
                columns = [ids.slice(row, rows), np.diff(offsets), removed, begun[offsets[1:]] - begun[offsets[:-1]]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), kept], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    joined = repeats.join_texts(texts, spans, "left").select("id", "body", "spans")
    return joined.mapInArrow(strip, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeated(docs: DataFrame, *, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``.  A character that a cut splits goes
    as a whole, ``n_chars`` follows the new text, and documents left without text go."""
    keyed, key = repeats.with_row_key(docs)
    found = remove_repeated_bytes(keyed, id_col=key, length=length, whole_characters=True).where("n_removed > 0")
    # Repeated rows lose the same bytes.
    left = F.col("kept").cast("string")
    cut = found.groupBy(F.col("id").alias(key)).agg(F.first(F.struct(left.alias("text"), F.length(left).alias("n_chars"))).alias(f"{key}_cut"))
    joined = keyed.join(cut, key, "left")
    new = F.col(f"{key}_cut")
    columns = [F.when(new.isNull(), F.col(c)).otherwise(new[c]).alias(c) if c in ("text", "n_chars") else F.col(c) for c in docs.columns]
    return joined.where(new.isNull() | (new["text"] != "")).select(*columns)


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from each document and the
    SHA-256 of what is left."""
    docs = read_table(spark, folder, "documents")
    return remove_repeated_bytes(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
