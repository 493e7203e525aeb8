"""Numbering rows within groups without putting a whole group in one task.

``row_number`` over ``Window.partitionBy(group)`` sends every row of a group to
one task, so a session that sends a third of all questions would be numbered by
one core.  :func:`number_within` instead range-partitions the rows by
``(group, order...)`` (which cuts a hot group into several partitions), numbers
each ``(partition, group)`` slice locally, and adds the row counts of the
group's earlier slices from a small table with one row per slice.  The same
table carries the last value of each slice, so the previous row's value is
exact across slice borders too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.io import cut_lineage


def number_within(
    df: DataFrame,
    group: str,
    order: list[str],
    *,
    number_col: str = "row_no",
    previous_of: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``number_col`` (1, 2, ... per ``group`` in ``order``) and,
    when ``previous_of`` is given, ``prev_<previous_of>``: that column's value
    in the group's previous row (NULL for the first).

    ``order`` must make rows unique within a group.  ``df`` is checkpointed
    after the range partitioning so partition ids are stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
    ranged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))

    local_w = Window.partitionBy("_pid", group).orderBy(*keys)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    if previous_of is not None:
        local = local.withColumn("_local_prev", F.lag(previous_of).over(local_w))

    aggs = [F.count(F.lit(1)).alias("_n")]
    if previous_of is not None:
        last = F.max_by(F.col(previous_of), F.struct(*[F.col(o) for o in order]))
        aggs.append(last.alias("_last"))
    slices = ranged.groupBy("_pid", group).agg(*aggs)
    across = Window.partitionBy(group).orderBy("_pid")
    slices = slices.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    cols = ["_pid", group, "_offset"]
    if previous_of is not None:
        slices = slices.withColumn("_slice_prev", F.lag("_last").over(across))
        cols.append("_slice_prev")
    # One row per (partition, group) slice: at most partitions + groups rows.
    joined = local.join(slices.select(*cols), ["_pid", group], "left")
    out = joined.withColumn(number_col, (F.col("_offset") + F.col("_local")).cast("int"))
    if previous_of is not None:
        prev: Column = F.when(F.col("_local") == 1, F.col("_slice_prev")).otherwise(F.col("_local_prev"))
        out = out.withColumn(f"prev_{previous_of}", prev)
        out = out.drop("_local_prev", "_slice_prev")
    return out.drop("_pid", "_local", "_offset")


def last_within(df: DataFrame, group: str, order: list[str], value: str, *, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``last_<value>``: the last ``value`` that is not NULL among the group's rows up
    to and including each row, in ``order``.

    A hot group is cut into several partitions as in :func:`number_within`; what an earlier
    partition hands on is one row for each group that continues across a border.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, *order)
    ranged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))
    position = F.when(F.col(value).isNotNull(), F.struct(*order))
    slices = ranged.groupBy("_pid", group).agg(F.max_by(value, position).alias("_last"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_pid", group, F.last("_last", ignorenulls=True).over(before).alias("_carried")).where("_carried is not null")
    so_far = Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(so_far))
    # A partition continues at most one group of the one before it, so this side has at most n rows.
    joined = local.join(F.broadcast(carried), ["_pid", group], "left")
    return joined.withColumn(f"last_{value}", F.coalesce("_local", "_carried")).drop("_pid", "_local", "_carried")
