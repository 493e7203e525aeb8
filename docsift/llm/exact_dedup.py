"""Exact duplicates found by sorting texts, so that equal ones become neighbours.

Rows are range-partitioned by splitters that Spark samples, and each partition
is sorted on disk where memory does not suffice.  One pass over the sorted rows
compares every text with the one before it.  The sort key is a text's beginning,
its digest and the id, so splitters stay short and also cut through a group of
copies: however many rows are equal, they stay spread.  The first and last group
of a partition can go on in its neighbours; these few are put together by their
whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import fresh_dir, read_table

HEAD_CHARS = 32
_COLUMNS = ["id", "text_sha256", "part", "run", "head", "size", "keep_id", "edge"]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition.

    The run that reaches the end of a batch stays open: its rows wait, without their
    texts, until another text or the end of the partition shows its size.
    """
    part = TaskContext.get().partitionId()
    waiting: list[pa.RecordBatch] = []
    first_text = open_text = None
    runs = 0

    def closed(rows: pa.Table, new: np.ndarray, last_text: pa.Scalar | None = None) -> Iterator[pa.RecordBatch]:
        """``rows`` with the sizes of their runs, which start where ``new`` says."""
        starts, run = np.flatnonzero(new), np.cumsum(new) - 1
        size = np.diff(np.r_[starts, len(new)])
        edge: list[str | None] = [None] * len(new)
        if runs == 0:
            edge[0] = first_text.as_py()
        if last_text is not None:
            edge[starts[-1]] = last_text.as_py()
        ids = rows.column("id").combine_chunks()
        columns = [
            ids, rows.column("text_sha256").combine_chunks(), pa.array(np.full(len(new), part, np.int32)), pa.array(runs + run),
            # Copies are sorted so that the id to keep comes first.
            pa.array(new), pa.array(size[run]), ids.take(pa.array(starts[run])), pa.array(edge, pa.string()),
        ]
        yield from pa.Table.from_arrays(columns, _COLUMNS).to_batches(10_000)

    for batch in batches:
        if not len(batch):
            continue
        texts, light = batch.column("text"), batch.select(["id", "text_sha256"])
        first_text = texts[0] if first_text is None else first_text
        new = np.ones(len(batch), bool)
        new[0] = texts[0] != open_text
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        if not len(starts):
            waiting.append(light)
            continue
        last = int(starts[-1])
        held = sum(map(len, waiting))
        if held + last:
            marks = np.r_[np.zeros(held, bool), new[:last]]
            marks[0] = True
            yield from closed(pa.Table.from_batches([*waiting, light[:last]]), marks)
            runs += int(marks.sum())
        waiting, open_text = [light[last:]], texts[last]
    if waiting:
        rows = pa.Table.from_batches(waiting)
        yield from closed(rows, np.arange(len(rows)) == 0, open_text)


def exact_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", normalise: Callable[[Column], Column] | None = None, keep: str = "smallest"
) -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256``: each row's group of equal texts.

    Texts are equal when ``normalise`` (by default no change) gives equal strings;
    ``text_sha256`` is the digest of that string.  Of each group the row with the
    ``smallest`` or ``largest`` id stays, as ``keep`` says.  NULL counts as an empty
    text.  A NULL id stays only where a group has no other.  Of rows equal in id and
    text one stays.  Every row of ``docs`` gives one row.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    text = F.coalesce(normalise(text) if normalise else text, F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    by_id = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    order = [F.substring("text", 1, HEAD_CHARS), F.col("text_sha256"), by_id]
    runs = chosen.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _groups, f"id {kind}, text_sha256 string, part int, run long, head boolean, size long, keep_id {kind}, edge string"
    )
    path = fresh_dir(spark, "copies")
    runs.write.parquet(path)
    runs = spark.read.parquet(path)

    # Two rows for each partition at most.
    edges = runs.where("edge is not null").select("part", "run", "text_sha256", "edge", "size", "keep_id")
    best = F.max("keep_id") if keep == "largest" else F.min("keep_id")
    whole = edges.groupBy("text_sha256", "edge").agg(F.sum("size").alias("all"), best.alias("best"), F.min("part").alias("first_part"))
    joined = edges.select("part", "run", "text_sha256", "edge").join(whole, ["text_sha256", "edge"])
    joined = joined.select("part", "run", "all", "best", "first_part")
    return runs.join(F.broadcast(joined), ["part", "run"], "left").select(
        "id",
        F.when(F.col("all").isNull(), F.col("keep_id")).otherwise(F.col("best")).alias("keep_id"),
        F.coalesce("all", "size").alias("group_size"),
        (F.col("head") & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"),
        "text_sha256",
    )


def copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of identical texts; the newest (largest) id of a group stays."""
    return exact_copies(read_table(spark, folder, "documents"), keep="largest").withColumnRenamed("id", "doc_id")
