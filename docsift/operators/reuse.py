"""Answers taken over from earlier questions that were nearly the same.

Questions are embedded, and equal vectors are treated as one *spot*, so a question
that a kiosk sends all day is compared once.  The work has three steps:

1. **Near spots.**  Spots with answered questions are dealt out to the cells of their
   nearest centroids.  A spot visits only the cells whose border is within reach, which
   loses no neighbour, and keeps a neighbour only if it was answered before every
   closer one: a farther and later one is never the best.
2. **Nearest answered spot of each question**, by the time that each spot was first answered.
3. **Latest answer there before the question was asked**, by sorting answers and
   questions of a spot into one sequence of events.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from docsift.functions.embedding import EmbedderFactory, embed_column, hash_embedder
from docsift.functions.text import guard_error
from docsift.io import cut_lineage, ship_package
from docsift.operators.index import nearest_cell, squared_distances, train_centroids
from docsift.operators.knn import ROUND, SLACK, block_pairs, joined_frames, stack
from docsift.operators.ordering import last_within
from docsift.operators.questions import distinct_questions
from docsift.operators.replies import collect_model_answers


def cells_in_reach(vec: Column, centroids: np.ndarray, radius: float) -> Column:
    """``array<int>``: every cell that can hold a vector within ``radius`` of ``vec``, when
    vectors lie in the cell of their nearest centroid.  The border of two cells is the plane
    halfway between their centroids, and no vector beyond it is nearer than the plane."""
    cents = np.asarray(centroids, dtype=np.float64)
    apart = np.sqrt(np.stack([((cents - c) ** 2).sum(1) for c in cents]))
    ship_package()

    @pandas_udf("array<int>")
    def reach(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vecs in batches:
            if not len(vecs):
                yield pd.Series([], dtype=object)
                continue
            far = squared_distances(stack(vecs.tolist()), cents)
            home = far.argmin(1)
            ahead = far - far[np.arange(len(home)), home][:, None]
            near = ahead <= 2 * apart[home] * (radius + SLACK) + SLACK
            yield pd.Series([np.flatnonzero(row).astype(np.int32) for row in near], dtype=object)

    return reach(vec)


def _near_spots(max_distance: float):
    def near(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found: list[dict] = []
        if len(asking) and len(held):
            left, right = stack(asking["embedding"].tolist()), stack(held["embedding"].tolist())
            names, since = held["spot"].to_numpy(), held["since"].to_numpy()
            rough = (left * left).sum(1)[:, None] + (right * right).sum(1)[None, :] - 2.0 * (left @ right.T)
            for i, spot in enumerate(asking["spot"]):
                some = np.flatnonzero((rough[i] <= max_distance + SLACK) & (names != spot))
                distance = np.round(((right[some] - left[i]) ** 2).sum(1), ROUND)
                order = np.lexsort([since[some], distance])
                order = order[distance[order] <= max_distance]
                if not len(order):
                    continue
                some, distance = some[order], distance[order]
                level = np.flatnonzero(np.r_[True, distance[1:] != distance[:-1]])
                # When the closer levels had their first answer; the first level has none before it.
                closer = np.r_[np.iinfo(np.int64).max, np.minimum.accumulate(since[some][level])[:-1]]
                useful = since[some] < np.repeat(closer, np.diff(np.r_[level, len(some)]))
                found.append({"spot": spot, "near": names[some][useful], "distance": distance[useful], "since": since[some][useful]})
        return joined_frames(found, ["spot", "near", "distance", "since"])

    return near


def near_answered_spots(asking: DataFrame, held: DataFrame, max_distance: float, cells: int = 64) -> DataFrame:
    """``spot, near, distance, since``: for each spot of ``asking`` (``spot, embedding``) the other spots of
    ``held`` (``spot, embedding, since``) within ``max_distance`` that can be the best at some time."""
    centroids = train_centroids(held, "embedding", cells)
    if not len(centroids):
        return held.limit(0).select("spot", F.col("spot").alias("near"), F.lit(0.0).alias("distance"), "since")
    radius = float(np.sqrt(max_distance + 10.0**-ROUND))
    visits = asking.select("spot", "embedding", F.explode(cells_in_reach(F.col("embedding"), centroids, radius)).alias("cell"))
    # Fresh names, as both sides can come from one table.
    placed = held.select(*[F.col(c).alias(c) for c in ("spot", "embedding", "since")], nearest_cell(F.col("embedding"), centroids)["cell"].alias("cell"))
    blocks = block_pairs(visits, placed, ["cell"], query_id="spot", cand_ids=["spot"])
    return blocks.applyInPandas(_near_spots(max_distance), "spot string, near string, distance double, since long")


def reuse_answers(questions: DataFrame, replies: DataFrame, embedder: EmbedderFactory | None = None,
                  max_distance: float = 0.1, cells: int = 64) -> DataFrame:
    """``query_id, donor_id, distance, answer`` for every valid question: the answer of the nearest
    other question that was answered before this one was asked.

    ``distance`` is the squared distance of the two vectors, at most ``max_distance``.  Of equally near
    questions the one answered last counts, then the one with the lowest id.  Without such a question, or
    for a text without a vector, the last three columns are NULL.  Reused answers are never handed on.
    """
    valid = distinct_questions(questions).where(guard_error(F.col("query")).isNull())
    parts = int(questions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vectors = valid.repartition(parts, "query_id").select(
        "query_id", F.unix_micros("asked_at").alias("asked"), embed_column("query", embedder or hash_embedder()).alias("embedding"))
    asks = cut_lineage(vectors.withColumn("spot", F.sha2(F.to_json("embedding"), 256)))
    final = collect_model_answers(replies).where(F.col("answer").isNotNull())
    final = final.select("query_id", F.unix_micros("replied_at").alias("replied"), "answer")
    placed = asks.where(F.col("embedding").isNotNull()).join(final.select("query_id", "replied"), "query_id", "left")
    placed = cut_lineage(placed)

    spots = placed.groupBy("spot").agg(F.first("embedding").alias("embedding"), F.min("replied").alias("since"))
    near = near_answered_spots(spots.select("spot", "embedding"), cut_lineage(spots.where("since is not null")), max_distance, cells)
    # Neighbours matter where the question's own spot has no earlier answer, or one that is exactly as near.
    own = placed.join(spots.select("spot", "since"), "spot")
    alone = F.coalesce(F.col("since") >= F.col("asked"), F.lit(True)) | F.coalesce(F.col("replied") < F.col("asked"), F.lit(False))
    wanting = own.select("query_id", "asked", "spot", alone.alias("alone"))
    options = wanting.join(near, "spot").where("since < asked and (alone or distance = 0)")
    nearest = Window.partitionBy("query_id").orderBy("distance")
    chosen = options.withColumn("level", F.rank().over(nearest)).where("level = 1")

    # Of the events of one moment questions come first, so that they see earlier answers only; of
    # answers, the lowest id comes last.  A question answered before it was asked also looks just before its own answer.
    def event(spot: str, at: str, is_answer: bool, tie: Column, step: int, distance: Column) -> list[Column]:
        donor = F.struct(F.col("replied").alias("replied"), F.col("query_id").alias("donor_id"))
        return [F.col(spot).alias("spot"), F.col(at).alias("at"), F.lit(int(is_answer or step < 0)).alias("late"), tie.alias("tie"),
                F.lit(step).alias("step"), F.when(F.lit(not is_answer), F.col("query_id")).alias("query_id"), distance.alias("distance"),
                (donor if is_answer else F.lit(None).cast("struct<replied:long,donor_id:long>")).alias("donor")]

    zero, none = F.lit(0).cast("long"), F.lit(0.0)
    events = placed.where("replied is not null").select(*event("spot", "replied", True, -F.col("query_id"), 0, none))
    events = events.unionByName(placed.select(*event("spot", "asked", False, zero, 0, none)))
    events = events.unionByName(placed.where("replied < asked").select(*event("spot", "replied", False, -F.col("query_id"), -1, none)))
    events = events.unionByName(chosen.select(*event("near", "asked", False, zero, 0, F.col("distance"))))
    seen = last_within(events, "spot", ["at", "late", "tie", "step"], "donor").where("query_id is not null")
    seen = seen.where("last_donor is not null and last_donor.donor_id != query_id")
    best = F.min(F.struct("distance", (-F.col("last_donor.replied")).alias("age"), F.col("last_donor.donor_id").alias("donor_id")))
    donors = seen.groupBy("query_id").agg(best.alias("b")).select("query_id", "b.donor_id", "b.distance")
    answered = donors.join(final.select(F.col("query_id").alias("donor_id"), "answer"), "donor_id")
    return asks.select("query_id").join(answered, "query_id", "left").select("query_id", "donor_id", "distance", "answer")
