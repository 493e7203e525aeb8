"""Gapless numbering of a whole table without one task seeing all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.io import cut_lineage


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` plus ``rank`` (long, from 0) in the given order.

    Rows are range-partitioned, numbered in each partition, and shifted by the
    counts of the partitions before it, one number each.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = cut_lineage(rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    counts = {r["_part"]: r["count"] for r in spread.groupBy("_part").count().collect()}
    starts, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(part, 0)
    start = F.element_at(F.array(*map(F.lit, starts or [0])), F.col("_part") + 1).cast("long")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return spread.withColumn("rank", start + local - 1).drop("_part")
