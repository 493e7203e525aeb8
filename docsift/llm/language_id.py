"""Language identification in two steps: language family, then language.

Texts become frequencies of hashed three-byte sequences.  A linear support
vector machine tells each pair of families apart, and another one each pair of
languages within a family, where the differences are finer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import cut_lineage, read_table
from docsift.llm.textscan import text_blocks

TRAIN_ROWS = 5000
DIMENSIONS = 1024
UNKNOWN = "und"
# Language codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_LETTER = regex.compile(r"\p{L}")


def family(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def train_row(id_col: str = "doc_id") -> Column:
    """Rows that may teach the model; the others are held out."""
    return F.crc32(F.col(id_col).cast("string")) % 3 != 1


def frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Unit-length square roots of sequence frequencies, one row per document."""
    rows = len(offsets) - 1
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(data) < 3:
        return np.zeros((rows, DIMENSIONS), np.float32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(22)
    doc = np.repeat(np.arange(rows), np.diff(offsets))
    inside = doc[:-2] == doc[2:]
    counts = np.bincount(doc[:-2][inside] * DIMENSIONS + codes[inside], minlength=rows * DIMENSIONS).reshape(rows, DIMENSIONS)
    return (np.sqrt(counts) / np.sqrt(np.maximum(counts.sum(axis=1, keepdims=True), 1))).astype(np.float32)


@dataclass
class LanguageModel:
    """``separators`` hold weights and offset for each pair; positive means the first."""

    languages: list[str]
    separators: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def _choose(self, names: list[str], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name that wins most pairs, and its confidence."""
        wins = np.zeros((len(features), len(names)))
        for a, b in combinations(range(len(names)), 2):
            weights, offset = self.separators[names[a], names[b]]
            sure = 1 / (1 + np.exp(-2 * np.clip(features @ weights + offset, -30, 30)))
            wins[:, a] += sure
            wins[:, b] += 1 - sure
        return wins.argmax(axis=1), wins.max(axis=1) / max(len(names) - 1, 1) if len(names) > 1 else np.ones(len(features))

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families = sorted({family(x) for x in self.languages})
        chosen, score = self._choose(families, features)
        out = np.empty(len(features), object)
        for i, name in enumerate(families):
            members = [x for x in self.languages if family(x) == name]
            rows = np.flatnonzero(chosen == i)
            best, sure = self._choose(members, features[rows])
            out[rows] = np.array(members, object)[best]
            score[rows] *= sure
        return out, score

    def apply(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id, lang, score`` for each row; texts that are NULL or have no letter are ``und``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, offsets in text_blocks(batch.column(1)):
                    rows = len(offsets) - 1
                    texts = batch.column(1).slice(row, rows).to_pylist()
                    lettered = np.array([bool(_LETTER.search(t or "")) for t in texts])
                    if self.languages:
                        lang, score = self.predict(frequencies(data, offsets))
                    else:
                        lang, score = np.full(rows, UNKNOWN, object), np.zeros(rows)
                    lang[~lettered], score[~lettered] = UNKNOWN, 0.0
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, rows), pa.array(lang, pa.string()), pa.array(score)], ["id", "lang", "score"])

        kind = docs.schema[id_col].dataType.simpleString()
        chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        return chosen.mapInArrow(run, f"id {kind}, lang string, score double")


def fit(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", train_rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit on about ``train_rows`` rows outside the held-out part that have a language,
    picked by a hash of their id.  Without any such row every text is ``und``."""
    known = docs.where(train_row(id_col) & F.col(lang_col).isNotNull() & (F.length(text_col) > 20))
    share = min(1.0, train_rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(0)):
                flat = pa.array(frequencies(data, offsets).ravel().astype(np.float64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(offsets), dtype=np.int32) * DIMENSIONS), flat)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, len(lists)), lists], ["lang", "values"])

    sample = known.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).mapInArrow(run, "lang string, values array<double>")
    sample = cut_lineage(sample.select("lang", array_to_vector("values").alias("features")))
    model = LanguageModel(sorted(r.lang for r in sample.select("lang").distinct().collect()))
    groups: dict[str, list[str]] = {}
    for language in model.languages:
        groups.setdefault(family(language), []).append(language)
    sides = [(a, b, groups[a], groups[b]) for a, b in combinations(sorted(groups), 2)]
    sides += [(a, b, [a], [b]) for members in groups.values() for a, b in combinations(members, 2)]
    for a, b, first, second in sides:
        rows = sample.where(F.col("lang").isin(first + second)).withColumn("label", F.col("lang").isin(first).cast("double"))
        svm = LinearSVC(maxIter=25, regParam=1e-3, standardization=False).fit(rows)
        model.separators[a, b] = svm.coefficients.toArray(), float(svm.intercept)
    return model


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the rows the model never learned from marked."""
    docs = read_table(spark, folder, "documents")
    found = fit(docs).apply(docs)
    return found.select(F.col("id").alias("doc_id"), F.coalesce(~train_row("id"), F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score")
