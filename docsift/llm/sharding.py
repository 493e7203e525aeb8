"""Assignment of documents to shards on a consistent-hash ring with bounded loads.

Each shard owns many points of a ring, and a document belongs to the next point
clockwise of its own.  A shard takes no more than its share; what overflows goes
on clockwise to the next shard with room.  With shares that add up to the row
count, shard sizes differ by one row at most, while most documents stay where
plain hashing puts them, so few move when a shard is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.io import cut_lineage, read_table

CELL_BITS = 14
POINTS = 64


def ring_owners(spark: SparkSession, shards: int, points: int) -> list[int]:
    """Owner of each cell of the ring: the shard of the first point at or after it."""
    cells = 1 << CELL_BITS
    place = F.shiftrightunsigned(F.xxhash64(F.lit("point"), "shard", "point"), 64 - CELL_BITS)
    table = spark.range(shards * points).select((F.col("id") % shards).alias("shard"), F.floor(F.col("id") / shards).alias("point"))
    taken = {r.place: r.shard for r in table.select(place.alias("place"), "shard").orderBy(F.desc("shard")).collect()}
    owners, owner = [0] * cells, taken[min(taken)]
    for cell in reversed(range(cells)):
        owners[cell] = owner = taken.get(cell, owner)
    return owners


def bounded_segments(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first, last, shard, slot)``: which shard takes which rows of a cell, and
    the slot that the first of them gets."""
    total, cells = sum(counts.values()), len(owners)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, segments, over = [0] * shards, [], []

    def take(cell: int, first: int, shard: int) -> int:
        n = min(room[shard] - used[shard], counts[cell] - first)
        if n:
            segments.append((cell, first, first + n - 1, shard, used[shard]))
            used[shard] += n
        return first + n

    for cell in sorted(counts):
        first = take(cell, 0, owners[cell])
        if first < counts[cell]:
            over.append((cell, first))
    for cell, first in over:
        at = cell
        while first < counts[cell]:
            at = (at + 1) % cells
            if used[owners[at]] < room[owners[at]]:
                first = take(cell, first, owners[at])
            elif at == cell:
                # Shards that own no cell take what is left.
                first = take(cell, first, next(s for s in range(shards) if used[s] < room[s]))
    return segments


def assign_shards(docs: DataFrame, *, shards: int = 8, points: int = POINTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1, with NULL as an empty text.
    Shard row counts differ by at most one, and slots run from 0 in each shard.
    Rows equal in id and text are interchangeable.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = cut_lineage(rows.withColumn("place", F.xxhash64("id", "text_crc32")))
    rows = rows.withColumn("cell", F.shiftrightunsigned("place", 64 - CELL_BITS).cast("int"))
    # The ring has a fixed number of cells, so its counts and segments are small.
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    plan = bounded_segments(counts, ring_owners(spark, shards, points), shards)
    segments = spark.createDataFrame(plan, "cell int, first long, last long, shard int, slot long")
    numbered = rows.withColumn("row", F.row_number().over(Window.partitionBy("cell").orderBy("place", "id", "size")) - 1)
    held = numbered.join(F.broadcast(segments), "cell").where("row between first and last")
    return held.select("id", "size", "text_crc32", "shard", (F.col("slot") + F.col("row") - F.col("first")).alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for 8 shards of equal row counts."""
    found = assign_shards(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
