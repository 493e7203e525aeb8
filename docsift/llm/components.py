"""Connected components of a link table, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.io import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``; a component is named
    by its smallest node.

    Each turn a node takes the smallest name among its neighbours and then that
    name's own name, which halves the remaining distance.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().toDF("node", "next"))
    names = both.groupBy("node").agg(F.least(F.col("node"), F.min("next")).alias("component"))
    while True:
        names = cut_lineage(names)
        heard = both.join(names.select(F.col("node").alias("next"), "component"), "next").select("node", "component")
        closer = heard.union(names).groupBy("node").agg(F.min("component").alias("near"))
        of_name = names.select(F.col("node").alias("near"), F.col("component").alias("far"))
        after = closer.join(of_name, "near").select("node", F.least("near", "far").alias("component"))
        after = cut_lineage(after)
        if after.join(names, ["node", "component"], "left_anti").isEmpty():
            return after
        names = after
