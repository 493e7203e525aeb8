"""Toxicity scores from boosted trees over a few dense text features.

The features are densities: offensive terms, second-person words next to them,
capitals, punctuation and symbols inside words.  The offensive terms are a
short English list and, for other languages, word beginnings learned from
labelled texts.  Isotonic regression turns tree margins into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import cut_lineage, read_table
from docsift.llm.repeats import with_row_key
from docsift.llm.textscan import text_blocks

TRAIN_ROWS = 8000
MAX_TERMS = 400
THRESHOLD = 0.3
# Common English insults.
INSULTS = (
    "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "jerk", "loser", "moron", "pathetic",
    "scum", "stupid", "trash", "ugly", "worthless",
)
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = re.compile(r"\b(?:you|your|yours|u|ur|du|dich|dir|dein|ihr|tu|te|toi|ton|vous|votre|usted|ti|eres)\b")
NEAR_CHARS = 40
FEATURES = ("insults", "insult_rate", "terms", "term_rate", "second_person", "capitals", "punctuation", "shouts", "obfuscated", "digits")


def train_row(id_col: str = "doc_id") -> Column:
    """Rows that may teach the model; the others are held out."""
    return F.crc32(F.col(id_col).cast("string")) % 4 != 2


def learn_terms(sample: DataFrame, *, most: int = MAX_TERMS) -> list[str]:
    """Word beginnings of 4 to 7 letters that occur in toxic texts of ``sample
    (text, toxic)`` and hardly anywhere else, best first."""
    totals = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, rows = totals[0] or 0, totals[1]
    if not toxic or toxic == rows:
        return []
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))
    stems = F.flatten(F.transform(F.sequence(F.lit(4), F.lit(7)), lambda n: F.transform(words, lambda w: F.substring(w, F.lit(1), n))))
    found = sample.select("toxic", F.explode(F.array_distinct(stems)).alias("term")).where(F.length("term") > 3)
    counted = found.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    kept = counted.where((F.col("bad") >= max(4, toxic // 200)) & (F.col("good") * 20 <= F.col("bad")))
    return [r.term for r in kept.orderBy(F.desc(F.col("bad") - 20 * F.col("good")), "term").limit(most).collect()]


def add_features(docs: DataFrame, id_col: str, text_col: str, terms: list[str]) -> DataFrame:
    """``id`` and the feature columns of each whole text."""
    listed = {t: 1 for t in terms} | {t: 0 for t in INSULTS}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for term, kind in listed.items():
            finder.add_word(term, (kind, len(term)))
        finder.make_automaton()
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                rows = len(offsets) - 1
                hits = np.zeros((3, rows))
                for i, text in enumerate(batch.column(1).slice(row, rows).to_pylist()):
                    text = (text or "").lower()
                    for end, (kind, size) in finder.iter(text):
                        begin = end - size + 1
                        if begin and text[begin - 1].isalpha():
                            continue
                        hits[kind, i] += 1
                        near = text[max(begin - NEAR_CHARS, 0) : end + NEAR_CHARS]
                        hits[2, i] += bool(SECOND_PERSON.search(near))
                upper = (data >= 65) & (data <= 90)
                letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
                digit = (data >= 48) & (data <= 57)
                space = (data == 32) | ((data >= 9) & (data <= 13))
                mark = ~(letter | digit | space)
                inside = np.zeros(len(data), bool)
                inside[1:-1] = letter[:-2] & (mark | digit)[1:-1] & letter[2:]

                def per(mask: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
                    total = np.r_[0, np.cumsum(mask)]
                    return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)

                size, words = np.maximum(np.diff(offsets), 1), per(space) + 1
                columns = [hits[0], hits[0] / words, hits[1], hits[1] / words, hits[2], per(upper) / size, per(mark) / size]
                columns += [per((data == 33) | (data == 63)) / size, per(inside) / words, per(digit) / size]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, rows), *map(pa.array, columns)], ["id", *FEATURES])

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"id {kind}, " + ", ".join(f"{c} double" for c in FEATURES))


@dataclass
class ToxicityModel:
    """Learned terms, trees and calibration; without trees every score is ``base``."""

    terms: list[str]
    base: float = 0.0
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id, score`` for each row, repeated ones included; NULL texts count as empty.
        An empty table gives an empty result."""
        if self.trees is None:
            return docs.select(F.col(id_col).alias("id"), F.lit(self.base).alias("score"))
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(add_features(docs, id_col, text_col, self.terms))
        scored = self.calibration.transform(self.trees.transform(rows))
        return scored.select("id", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on about ``train_rows`` labelled rows outside the held-out part, picked by
    a hash of their id.

    Three quarters grow the trees and the rest calibrates them.  Labels that are
    NULL, or whose id occurs in no document, teach nothing.  An id teaches once: as toxic
    if any of its labels says so, by the first of its texts in their order.  Without toxic or
    without clean rows the model gives their share as a constant.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    known = known.where(train_row("id"))
    share = min(1.0, train_rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = cut_lineage(texts.join(known, "id").groupBy("id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")))
    toxic, rows = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    if not toxic or toxic == rows:
        return ToxicityModel([], (toxic or 0) / max(rows, 1))
    terms = learn_terms(sample)
    features = add_features(sample, "id", "text", terms).join(sample.select("id", "toxic"), "id")
    features = cut_lineage(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features).select("id", "toxic", "features"))
    calibrates = F.pmod(F.xxhash64(F.lit("calibrate"), "id"), F.lit(4)) == 0
    if features.where(calibrates).isEmpty() or features.where(~calibrates).isEmpty():
        calibrates, grown = F.lit(True), features
    else:
        grown = features.where(~calibrates)
    trees = GBTClassifier(labelCol="toxic", maxIter=10, maxDepth=3, stepSize=0.3, seed=7, minInstancesPerNode=5).fit(grown)
    margins = trees.transform(features.where(calibrates))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="rawPrediction", featureIndex=1, predictionCol="calibrated").fit(
        margins.withColumn("toxic", F.col("toxic").cast("double"))
    )
    return ToxicityModel(terms, toxic / rows, trees, calibration)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the rows the model never learned from marked."""
    docs = read_table(spark, folder, "documents")
    scores = fit(docs, read_table(spark, folder, "labels")).score(docs)
    return scores.select(
        F.col("id").alias("doc_id"), F.coalesce(~train_row("id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose ``text`` scores ``threshold`` or more.

    Of repeated rows all go or none; an empty table stays empty.
    """
    keyed, key = with_row_key(docs)
    bad = fit(docs, labels).score(keyed, id_col=key).where(F.col("score") >= threshold).select(F.col("id").alias(key))
    return keyed.join(bad.distinct(), key, "left_anti").select(*docs.columns)
