"""Fill-in-the-middle examples: documents cut in three and put in another order.

A model that learns to fill gaps needs texts whose middle comes last.  Cuts are
drawn between units (a run of ASCII letters, or any other single character) and
counted in characters, while texts are stored as UTF-8 bytes.  Only characters
of several bytes make the two differ, so a block of texts keeps just those:
their positions and the bytes that they add.  A binary search in that list turns
a character position into a byte position and back; between its entries both
advance alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import read_table
from docsift.llm.textscan import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WideCharacters:
    """Characters of more than one byte in a block of UTF-8 text."""

    def __init__(self, data: np.ndarray) -> None:
        self._byte = np.flatnonzero(data >= 0xC0)
        lead = data[self._byte]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self._excess = np.r_[0, np.cumsum(extra)]
        self._char = self._byte - self._excess[:-1]

    def to_chars(self, byte: np.ndarray) -> np.ndarray:
        """Character positions of byte positions where a character starts."""
        return byte - self._excess[np.searchsorted(self._byte, byte)]

    def to_bytes(self, char: np.ndarray) -> np.ndarray:
        """Byte positions of character positions."""
        return char + self._excess[np.searchsorted(self._char, char)]


def unit_starts(data: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Character positions where a unit starts; rows start at the characters ``row_starts``."""
    lead = data[(data & 0xC0) != 0x80]
    letter = ((lead | 32) - np.uint8(97)) < 26
    start = np.ones(len(lead), bool)
    start[1:] = ~(letter[1:] & letter[:-1])
    start[row_starts[row_starts < len(lead)]] = True
    return np.flatnonzero(start)


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text")):
            rows = batch.slice(first, len(offsets) - 1)
            forms = rows.column("form").to_pylist()
            wide = WideCharacters(data)
            bounds = wide.to_chars(offsets)
            starts = unit_starts(data, bounds[:-1])
            units = np.searchsorted(starts, bounds)
            n = np.diff(units)
            draws = [rows.column(c).to_numpy() % (n + 1) for c in ("draw1", "draw2")]
            # The place after a text's last unit is where the next text starts.
            starts = np.r_[starts, bounds[-1]]
            low, high = (starts[units[:-1] + pick(*draws)] for pick in (np.minimum, np.maximum))
            cuts = np.stack([offsets[:-1], wide.to_bytes(low), wide.to_bytes(high), offsets[1:]], 1).tolist()
            raw, texts = data.tobytes(), []
            for form, (a, b, c, d) in zip(forms, cuts, strict=True):
                if form == "plain":
                    texts.append(raw[a:d])
                elif form == "psm":
                    texts.append(b"".join((marks[0], raw[a:b], marks[1], raw[c:d], marks[2], raw[b:c])))
                else:
                    texts.append(b"".join((marks[1], raw[c:d], marks[0], raw[a:b], marks[2], raw[b:c])))
            plain = np.array([f == "plain" for f in forms])
            sizes = [pa.array(s, pa.int64(), mask=plain) for s in (low - bounds[:-1], high - low)]
            output = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n, pa.int64()), rows.column("form"), *sizes, output], names)


def fill_in_middle(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, spm_percent: int = 20
) -> DataFrame:
    """``id, n, form, prefix_chars, middle_chars, output`` of each whole text.

    ``percent`` of the texts are cut in prefix, middle and suffix at two places
    drawn from ``seed`` and the id, so a rerun gives the same cuts.
    ``spm_percent`` of these put the suffix first (form ``spm``), the others the
    prefix (``psm``); the middle comes last.  The rest, empty texts, and texts
    that hold one of the three marks keep their order (``plain``, sizes NULL).

    ``n`` counts the units of the text.  A NULL text is empty; a NULL id draws as an
    empty string does, and rows with equal ids draw alike.  Every row gives one row.
    """
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    chosen = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.sha2(F.concat(F.lit(f"{seed}:"), name), 256).alias("digest"),
    )
    draw = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (draw[2] % 100 >= percent), "plain")
        .when(draw[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    drawn = chosen.select("id", "text", form.alias("form"), draw[0].alias("draw1"), draw[1].alias("draw2"))
    return drawn.mapInArrow(_rearranged, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`fill_in_middle` gave as ``output`` in the given form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def infill_report(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with digests of the example and of the text rebuilt from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text("output", "form"), 256).alias("restored_sha256"),
    )
