"""Which beginnings conversations share, and what caching them would save.

Conversations that start with the same turns share a path from the root of a
trie.  What lies below a node is found without walking the tree: the tour that
goes down and up every edge passes each node twice, on entering and on leaving
it, and a subtree is what lies between.  So the tour's arcs are ranked as a
list, with running sums of leaves and savings.

Nodes are numbered by their smallest conversation and depth, which keeps most of
a path, and most siblings, in one partition.  Each partition first shortens its
part of the list to segments; the segments, which are few, are ranked by
doubling: each looks up the one before it, then two before, then four.

A conversation, a common first turn or a group of equal conversations may hold
much of the table: orders and running values go by ranges of rows, not by group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.io import cut_lineage, fresh_dir
from docsift.llm.ranking import ranked
from docsift.operators.ordering import number_within

_ARC = T.StructType([T.StructField(n, T.LongType()) for n in ("arc", "before", "segment", "leaves", "saved")] + [T.StructField("last", T.BooleanType())])


def path_keys(turns: DataFrame) -> DataFrame:
    """``conv, depth, size, key, parent`` of each turn of ``conv, turn, role, text``.

    A key is a pair of independent 64-bit hashes of all turns up to this one: each
    turn's hashes, which include its depth, are combined by exclusive or.
    """
    # Turns of equal number are put in an order that depends on role and text only.
    light = turns.select("conv", "turn", "role", F.xxhash64("text").alias("code"), F.xxhash64(F.lit("second"), "text").alias("code2"), F.octet_length("text").alias("size"))
    numbered = number_within(light, "conv", ["turn", "role", "code"], number_col="depth")
    own = [F.xxhash64("depth", "role", "code", "code2"), F.xxhash64(F.lit("second"), "depth", "role", "code", "code2")]
    coded = numbered.select("conv", "depth", "size", own[0].alias("own0"), own[1].alias("own1"))
    spread = cut_lineage(coded.repartitionByRange("conv", "depth").withColumn("part", F.spark_partition_id()))
    # A conversation can span partitions: the values of its earlier slices are added from one row per slice.
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    slices = spread.groupBy("part", "conv").agg(F.bit_xor("own0").alias("all0"), F.bit_xor("own1").alias("all1"))
    slices = slices.select("part", "conv", *(F.coalesce(F.bit_xor(f"all{i}").over(earlier), F.lit(0)).alias(f"past{i}") for i in (0, 1)))
    here = Window.partitionBy("part", "conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    local = spread.select("*", *(F.bit_xor(f"own{i}").over(here).alias(f"sum{i}") for i in (0, 1)))
    whole = [F.col(f"sum{i}").bitwiseXOR(F.col(f"past{i}")) for i in (0, 1)]
    return local.join(slices, ["part", "conv"]).select(
        "conv", "depth", "size", F.struct(*whole).alias("key"), F.struct(*(w.bitwiseXOR(F.col(f"own{i}")) for i, w in enumerate(whole))).alias("parent")
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal keys, fed piece by piece."""
    key = digest = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], key_type), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        key_type = batch.schema.field("key").type
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if k == key:
                digest.update(b",")
            else:
                if digest:
                    yield row()
                key, digest = k, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield row()


def end_digests(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256``: digest of the ascending, comma-joined ids ``conv`` of each key."""
    spread = ends.repartitionByRange("key", "conv").withColumn("part", F.spark_partition_id())
    ids = F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string"))
    pieces = spread.groupBy("key", "part").agg(F.array_join(ids, ",").alias("ids"))
    kind = ends.schema["key"].dataType.simpleString()
    return pieces.repartition("key").sortWithinPartitions("key", "part").mapInArrow(_hash_lists, f"key {kind}, ends_sha256 string")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank the arcs of one partition's nodes as far as the list stays in the partition.

    ``leaves`` and ``saved`` of an arc are the sums from its segment's first arc up
    to itself; ``last`` marks the arc after which the list leaves the partition.
    """
    held = [b for b in batches if len(b)]
    if not held:
        return
    nodes = pa.Table.from_batches(held).combine_chunks()
    rank, parent, previous, last_child = (nodes.column(c).fill_null(-1).to_numpy() for c in ("rank", "parent_rank", "previous", "last_child"))
    # Arc 2r enters node r, arc 2r + 1 leaves it.
    enter = np.where(previous >= 0, 2 * previous + 1, np.where(parent >= 0, 2 * parent, -1))
    leave = np.where(last_child >= 0, 2 * last_child + 1, 2 * rank)
    before = np.stack([enter, leave], 1).ravel()
    size, base = len(before), 2 * int(rank[0])
    inside = (before >= base) & (before < base + size)
    jump = np.where(inside, before - base, np.arange(size))
    last = np.ones(size, bool)
    last[jump[inside]] = False
    weights = np.zeros((size, 2), np.int64)
    weights[::2, 0] = last_child < 0
    weights[::2, 1] = nodes.column("node_saved").to_numpy()
    sums = np.where(inside[:, None], weights, 0)
    while (jump[jump] != jump).any():
        sums += sums[jump]
        jump = jump[jump]
    sums += weights[jump]
    fields = [np.arange(base, base + size), before, jump + base, sums[:, 0], sums[:, 1], last]
    for side, name in enumerate(("enter", "leave")):
        nodes = nodes.append_column(name, pa.StructArray.from_arrays([pa.array(f[side::2]) for f in fields], _ARC.names))
    yield from nodes.to_batches(10_000)


def _before_segments(arcs: DataFrame) -> DataFrame:
    """``segment, leaves, saved``: the sums over all arcs before each segment."""
    ends = arcs.where("last").select(F.col("arc").alias("before"), F.col("segment").alias("prior"), "leaves", "saved")
    found = arcs.where("arc = segment").select("segment", "before").join(ends, "before", "left")
    found = cut_lineage(found.select("segment", "prior", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("leaves", "saved"))))
    while not found.where("prior is not null").isEmpty():
        further = found.select(F.col("segment").alias("prior"), F.col("prior").alias("next"), F.col("leaves").alias("more"), F.col("saved").alias("more_saved"))
        found = cut_lineage(found.join(further, "prior", "left").select(
            "segment", F.col("next").alias("prior"),
            (F.col("leaves") + F.coalesce("more", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
    return found.drop("prior")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; turns go by ``turn``, NULL first, and
    a NULL role or text is an empty one.  Turns of one number, repeated rows
    included, all count, in a fixed order.  Rows without ``conv_id`` belong to no
    conversation and are left out.  ``conversations`` may name further ``conv_id``
    that have no turns.  Other columns are ignored; no conversations give no rows.

    ``conv_id, depth`` name a node: the smallest conversation that starts with it and
    its number of turns (0: the root).  ``parent_conv_id`` names its parent, ``n_convs``
    counts the conversations that start with it, ``n_children`` and ``n_leaves`` the
    nodes right below and the childless ones in its subtree.  ``saved_tokens`` sums, over
    the subtree, the bytes of a node's last text that all but one conversation could
    reuse.  ``ends_sha256`` is the digest of the comma-joined ids that end at the node.
    """
    empty = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    paths = cut_lineage(path_keys(turns.where("conv_id is not null").select(F.col("conv_id").alias("conv"), "turn", *empty)))
    key_type = paths.schema["key"].dataType
    root = F.struct(F.lit(0).cast("long"), F.lit(0).cast("long")).cast(key_type)
    ends = paths.select("conv", "depth", "key")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").alias("conv")).distinct()
        ends = ends.unionByName(ids.select("conv", F.lit(0).alias("depth"), root.alias("key")))
    ends = cut_lineage(ends.groupBy("conv").agg(F.max_by("key", "depth").alias("key")))

    def gathered(rows: DataFrame, *more: Column) -> DataFrame:
        return rows.groupBy("key").agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *more)

    top = gathered(ends.select(root.alias("key"), "conv")).select(
        "*", F.lit(0).alias("depth"), F.lit(0).alias("size"), F.lit(None).cast(key_type).alias("parent"))
    below = gathered(paths, F.max("depth").alias("depth"), F.max("size").alias("size"), F.max("parent").alias("parent"))
    nodes = ranked(top.unionByName(below), F.col("conv_id"), F.col("depth"))
    nodes = cut_lineage(nodes.withColumn("node_saved", (F.col("n_convs") - 1) * F.col("size")).drop("size"))

    parents = nodes.select(F.col("key").alias("parent"), F.col("rank").alias("parent_rank"), F.col("conv_id").alias("parent_conv_id"))
    children = cut_lineage(nodes.join(parents, "parent").select("rank", "parent_rank", "parent_conv_id"))
    siblings = number_within(children, "parent_rank", ["rank"], previous_of="rank").select("rank", "parent_rank", "parent_conv_id", F.col("prev_rank").alias("previous"))
    families = children.groupBy(F.col("parent_rank").alias("rank")).agg(F.count(F.lit(1)).alias("n_children"), F.max("rank").alias("last_child"))
    linked = nodes.drop("parent").join(siblings, "rank", "left").join(families, "rank", "left").join(end_digests(ends), "key", "left").drop("key")

    schema = T.StructType([*linked.schema.fields, T.StructField("enter", _ARC), T.StructField("leave", _ARC)])
    path = fresh_dir(turns.sparkSession, "tour")
    linked.repartitionByRange("rank").sortWithinPartitions("rank").mapInArrow(_segments, schema).write.parquet(path)
    toured = turns.sparkSession.read.schema(schema).parquet(path)

    past = _before_segments(toured.select(F.explode(F.array("enter", "leave")).alias("arc")).select("arc.*"))
    # Only subtrees that leave their segment need the sums before it.
    split = toured.where("enter.segment != leave.segment")
    for side in ("enter", "leave"):
        sums = past.select(F.col("segment").alias(f"{side}_segment"), F.struct("leaves", "saved").alias(f"{side}_past"))
        split = split.withColumn(f"{side}_segment", F.col(f"{side}.segment")).join(sums, f"{side}_segment")
    nothing = F.struct(F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    near = toured.where("enter.segment = leave.segment").select("*", nothing.alias("enter_past"), nothing.alias("leave_past"))

    def between(what: str) -> Column:
        return F.col(f"leave.{what}") + F.col(f"leave_past.{what}") - F.col(f"enter.{what}") - F.col(f"enter_past.{what}")

    return near.unionByName(split.select(near.columns)).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (between("leaves") + F.col("last_child").isNull().cast("long")).alias("n_leaves"),
        (between("saved") + F.col("node_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
