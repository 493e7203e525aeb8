"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

Two sets over the threshold share a shingle among their first ones in hash
order, the prefix.  A rare prefix shingle is an index key by itself.  A frequent
one, such as part of a line that many documents quote, would put all of them
under one key, so it is none.  To make up for that, prefixes are longer by some
slack: two near sets that share no rare shingle there share more frequent ones
than the slack.  Sets with so many are indexed by combinations as well: their
shingles are dealt to more classes than two near sets can differ in, so at least
one class holds the same combination in both.  Every candidate pair is verified
on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import cut_lineage, read_table
from docsift.llm.components import components
from docsift.llm.repeats import keyed_texts, with_row_key
from docsift.llm.textscan import PrefixHash, mix, text_blocks, words

SIMILARITY_PERCENT = 90
SHINGLE_WORDS = 3
# Documents under one prefix shingle up to which it counts as rare.
RARE = 16
# Rows of two numbers up to which a table is sent to every task.
BROADCAST_ROWS = 1_000_000
# Shingles of the sets that are compared with those of another block in one task.
BLOCK_SHINGLES = 1 << 18
# What a set counts in a block besides its shingles, which bounds the number of small sets.
_SET_COST = 128
_COLUMNS = 2048
_GROWTH = 1.5
_SKETCH = 256


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, offsets)`` per block: each document's distinct shingles, sorted.

    Words are folded for A-Z.  A text of fewer than ``size`` words has one
    shingle, all its words; one without words has none.
    """
    for row, data, offsets in text_blocks(texts):
        _, _, hashes, begins = words(data, offsets, fold_ascii=True)
        prefix = PrefixHash(hashes)
        rows = len(begins) - 1
        count = np.diff(begins)
        each = np.where(count >= size, count - size + 1, np.minimum(count, 1))
        doc = np.repeat(np.arange(rows), each)
        start = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each) + begins[:-1][doc]
        shingles = mix(prefix.of(start, np.minimum(count, size)[doc]))
        cuts = np.r_[0, np.cumsum(each)]
        sets = [np.unique(shingles[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        yield row, np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])]


def _slack(n):
    """Additional prefix shingles of a set of ``n``, a number or a column."""
    return 4 + (F.floor(n / 20) if isinstance(n, Column) else n // 20)


def _prefix(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a sorted set; any near set has more than the slack of them in its own prefix."""
    n = len(shingles)
    least = -(-n * percent // 100)
    # A set that only an equal one comes near to needs no key.
    return shingles[: n - least + 1 + _slack(n)] if n * 100 // percent > n else shingles[:0]


def _combinations(shingles: np.ndarray, percent: int) -> list[np.ndarray]:
    """Keys of one sorted set that combine all its shingles of a class.

    A set too thin to fill its classes adds the single shingles of its prefix.
    """
    n = len(shingles)
    least = -(-n * percent // 100)
    level = int(math.log(n, _GROWTH))
    levels = [level]
    # A partner may be smaller; the pair meets on the smaller set's level.
    if int(math.log(max(least, 1), _GROWTH)) < level:
        levels.append(level - 1)
    keys = []
    for at in levels:
        largest = math.ceil(_GROWTH ** (at + 1))
        differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
        spare = 2 + differ // 50
        classes = differ + spare
        own = (shingles >> np.uint64(33)) % np.uint64(classes)
        sums = np.zeros(classes, np.uint64)
        np.add.at(sums, own, mix(shingles))
        full = np.flatnonzero(np.bincount(own.astype(np.int64), minlength=classes))
        keys.append(mix(sums[full] + mix(full.astype(np.uint64) + np.uint64(at << 40))))
        if classes - len(full) >= spare:
            keys.append(mix(shingles[: n - least + 1] + np.uint64(at + 1)))
    return keys


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int32)), pa.array(flat))


def _index(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_key, id, n, node, sketch, prefix``; documents with equal sets share a node.
    ``sketch`` counts the shingles by hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, cuts in shingle_sets(batch.column(2), size):
                rows, n = len(cuts) - 1, np.diff(cuts)
                total = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5BD1E995)))]
                node = mix(total[cuts[1:]] - total[cuts[:-1]] + n.astype(np.uint64)).view(np.int64)
                part = np.repeat(np.arange(rows), n) * _SKETCH + (shingles % np.uint64(_SKETCH)).astype(np.int64)
                # Capped counts differ by no more than the real ones.
                counts = pa.array(np.minimum(np.bincount(part, minlength=rows * _SKETCH), 127).astype(np.int8))
                sketch = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * _SKETCH), counts)
                prefix = _lists([_prefix(shingles[a:b], percent) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)])
                columns = [batch.column(0).slice(row, rows), batch.column(1).slice(row, rows), pa.array(n), pa.array(node), sketch, prefix]
                yield pa.RecordBatch.from_arrays(columns, ["doc_key", "id", "n", "node", "sketch", "prefix"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("doc_key", "id", "text").mapInArrow(
        run, f"doc_key long, id {kind}, n long, node long, sketch array<tinyint>, prefix array<long>"
    )


def _set_columns(texts: DataFrame, holders: DataFrame, size: int, make: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``node, values``: what ``make`` gives for the set of each node in ``holders``."""
    holders = cut_lineage(holders.select("doc_key", "node"))
    if holders.count() <= BROADCAST_ROWS:
        holders = F.broadcast(holders)  # spares moving all texts to find a few

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, cuts in shingle_sets(batch.column(1), size):
                lists = _lists([make(shingles[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(lists)), lists], ["node", "values"])

    return texts.join(holders, "doc_key").select("node", "text").mapInArrow(run, "node long, values array<long>")


def _meet(entries: DataFrame) -> DataFrame:
    """The entries ``node, key`` of keys that different nodes share, with each key's first node
    ``a`` and its number of ``entries``."""
    # Dealt out by key once, for the counts and for the rows they belong to.
    entries = entries.repartition("key")
    keys = entries.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count(F.lit(1)).alias("entries"))
    return cut_lineage(entries.join(keys.where("a != b"), "key").select("key", "node", "a", "entries"))


def _links(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the threshold."""
    side = nodes.select("node", "n", "sketch")
    sized = pairs.distinct().join(side.toDF("a", "na", "sa"), "a").join(side.toDF("b", "nb", "sb"), "b")
    # Sets differ at least as much as the counts of their hash ranges.
    differ = F.aggregate(F.zip_with("sa", "sb", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    pairs = cut_lineage(sized.where(differ * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent)).select("a", "b"))
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    sets = cut_lineage(_set_columns(texts, wanted, size, lambda shingles: shingles).dropDuplicates(["node"]))
    sides = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - common
    return sides.where(common * 100 >= either * percent).select("a", "b")


def _near(sets: pa.ListArray, percent: int) -> np.ndarray:
    """Matrix of the sets that reach the threshold, from counting common members."""
    n = np.diff(sets.offsets.to_numpy())
    _, member, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(n)), n)
    # Members of one set only add nothing in common.
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[member]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(n), len(n)), np.float32)
    for low in range(0, int((times > 1).sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        held = np.zeros((len(n), _COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    return common >= -(-np.add.outer(n, n) * percent // (100 + percent))


def _tree(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``near`` connects, fewer than it has rows."""
    left = np.ones(len(near), bool)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(len(near)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(near[at] & left)
            left[new] = False
            ends.append((np.full(len(new), at), new))
            reached.extend(new.tolist())
    return np.concatenate([e[0] for e in ends]), np.concatenate([e[1] for e in ends])


def _possible(n: np.ndarray, sketches: np.ndarray, component: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be near one of another component, going by the counts of their hash ranges."""
    found = np.zeros(len(n), bool)
    for at in range(0, len(n), 256):
        part = slice(at, at + 256)
        differ = np.zeros((len(n[part]), len(n)), np.int16)
        for counts in sketches.T.astype(np.int16):
            differ += np.abs(np.subtract.outer(counts[part], counts))
        near = differ * np.int64(100 + percent) <= np.add.outer(n[part], n) * (100 - percent)
        found[part] = (near & (component[part, None] != component)).any(axis=1)
    return found


def _block_links(members: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect near sets of different ``component`` among the ``node`` rows of each ``a``.

    A large group is dealt into blocks, and a task compares two of them, so
    neither a whole group nor its pairs are ever rows of one task.
    """
    sized = members.join(nodes.select("node", "n"), "node")
    blocks = sized.groupBy("a").agg(F.ceil(F.sum(F.col("n") + _SET_COST) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    dealt = sized.join(blocks, "a").withColumn("own", own).withColumn("other", F.explode(others))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    block = ["a", "low", "high"]

    def sift(group: pa.Table) -> pa.Table:
        n, component = group.column("n").to_numpy(), group.column("component").to_numpy()
        sketches = pa.concat_arrays(group.column("sketch").chunks).flatten().to_numpy().reshape(-1, _SKETCH)
        return group.select([*block, "node"]).filter(pa.array(_possible(n, sketches, component, percent)))

    # Sketches join last, so that they are dealt out once.
    sifted = dealt.select(*block, "node", "n", "component").join(nodes.select("node", "sketch"), "node").groupBy(*block)
    left = cut_lineage(sifted.applyInArrow(sift, "a long, low int, high int, node long"))
    wanted = nodes.join(left.select("node").distinct(), "node")
    sets = _set_columns(texts, wanted, size, lambda shingles: shingles).dropDuplicates(["node"])

    def compare(group: pa.Table) -> pa.Table:
        a, b = _tree(_near(pa.concat_arrays(group.column("values").chunks), percent))
        node = group.column("node").to_numpy()
        return pa.table({"a": node[a], "b": node[b]})

    return cut_lineage(left.join(sets, "node").groupBy(*block).applyInArrow(compare, "a long, b long").distinct())


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """``doc_key, id, n_shingles, component_id, component`` for each row of ``docs``.

    Two documents link when the Jaccard similarity of their shingle sets is at
    least ``percent`` / 100; ``component_id`` is the smallest id that links
    reach, and ``component`` tells groups apart whose smallest ids are equal.  A NULL text or one without words has no shingles and links with
    nothing, so its component is its own id.  NULL ids are never the smallest.
    Repeated rows link with each other.  An empty table gives an empty result.
    """
    texts = keyed_texts(docs, id_col, text_col)
    scanned = _index(texts, size, percent)
    # Prefixes are most of the index and needed once, so they are not written.
    index = cut_lineage(scanned.drop("prefix"))
    nodes = index.groupBy("node").agg(F.min("doc_key").alias("doc_key"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    singles = _meet(scanned.select("node", F.explode("prefix").alias("key")))
    common = singles.where(F.col("entries") > RARE).groupBy("node").agg(F.countDistinct("key").alias("common"))
    # A small set may have no more shingles than the slack; then near ones share at least its percentage.
    least = F.least(_slack(F.floor(F.col("n") * percent / 100)) + 1, F.ceil(F.col("n") * percent / 100))
    frequent = nodes.join(common, "node").where(F.col("common") >= least)
    combined = _set_columns(texts, frequent, size, lambda s: np.concatenate([s[:0], *_combinations(s, percent)]) if len(s) else s)
    combinations = _meet(combined.select("node", F.explode("values").alias("key")))
    # Compare all sets of a key with its first one, then all sets that are still in different groups.
    crowded = singles.where(F.col("entries") <= RARE).union(combinations).select("key", "node", "a").distinct()
    links = cut_lineage(_links(crowded.where("node > a").select("a", F.col("node").alias("b")), texts, nodes, size, percent))
    groups = components(links)
    named = crowded.where("node != a").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = cut_lineage(named.join(apart.select("key"), "key").select("a", "node", "component").distinct())
    if not rest.isEmpty():
        groups = components(links.union(_block_links(rest, texts, nodes, size, percent)))
    ids = index.where("n > 0").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = ids.groupBy("component").agg(F.min("id").alias("component_id"))
    # Names come from one row per node, so large groups of copies stay spread out.
    of_node = ids.select("node", "component").distinct().join(smallest, "component")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return index.join(of_node, "node", "left").select("doc_key", "id", F.col("n").alias("n_shingles"), own.alias("component_id"), "component")


def keep_one_each(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest
    ``doc_id``, whose copies are dropped too, also those under the same id.  Documents without
    words all stay."""
    keyed, key = with_row_key(docs)
    groups = near_duplicate_groups(docs, size=size, percent=percent)
    leads = groups.where((F.col("n_shingles") > 0) & F.col("id").eqNullSafe(F.col("component_id")))
    rows = leads.groupBy("component", "doc_key").agg(F.count(F.lit(1)).alias("rows"))
    first = rows.groupBy("component").agg(F.min(F.struct("doc_key", "rows")).alias("first"))
    wordless = groups.where("n_shingles = 0").select("doc_key", F.lit(False)).distinct()
    kept = cut_lineage(first.select("first.doc_key", F.col("first.rows") > 1).union(wordless).toDF(key, "_repeated"))
    # Only rows that occur more than once are brought together.
    once = keyed.join(kept.where("not _repeated"), key, "left_semi")
    repeated = keyed.join(kept.where("_repeated"), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of each document."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
