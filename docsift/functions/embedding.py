"""Embedders.

An embedder is a picklable callable ``list[str | None] -> list[list[float] | None]``
with a ``model`` name and a fixed ``dim``.  The job calls it once per Arrow batch
inside an iterator pandas UDF, so a real model is loaded once per task.

:class:`HashEmbedder` is the deterministic offline stand-in (signed feature
hashing): tokens are maximal runs of Unicode letters and digits of the
lower-cased text; a token adds +1 or -1 to dimension ``h mod dim`` where ``h`` is
the integer of the first 15 hex digits of the MD5 of its UTF-8 bytes and the
sign is + when ``h // dim`` is even.  The sum is scaled to unit length; no
tokens or an all-zero sum give ``None``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from docsift.io import ship_package

_TOKEN = re.compile(r"[^\W_]+")


class HashEmbedder:
    """Signed feature-hashing embedder, model name ``hash-<dim>``."""

    def __init__(self, dim: int = 64):
        self.dim = int(dim)
        self.model = f"hash-{self.dim}"

    def _slot(self, token: str, cache: dict) -> tuple[int, float]:
        hit = cache.get(token)
        if hit is None:
            h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:15], 16)
            hit = (h % self.dim, 1.0 if (h // self.dim) % 2 == 0 else -1.0)
            cache[token] = hit
        return hit

    def __call__(self, texts: list) -> list:
        cache: dict = {}
        out = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            vec = np.zeros(self.dim, dtype=np.float64)
            for tok in _TOKEN.findall(text.lower()):
                d, s = self._slot(tok, cache)
                vec[d] += s
            norm = float(np.sqrt(np.dot(vec, vec)))
            out.append(None if norm == 0.0 else (vec / norm).astype(np.float32))
        return out


EmbedderFactory = Callable[[], Callable]


def embed_column(text: Column | str, embedder_factory: EmbedderFactory) -> Column:
    """``array<float>`` column: ``embedder_factory()`` is built once per task and
    applied to each Arrow batch of ``text``."""

    @pandas_udf("array<float>")
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        embedder = embedder_factory()
        for texts in batches:
            values = [None if (t is None or t is pd.NA) else t for t in texts]
            yield pd.Series(embedder(values), dtype=object)

    ship_package()
    col = F.col(text) if isinstance(text, str) else text
    # Not deterministic, so that a filter on the vector does not embed every text twice.
    return _embed.asNondeterministic()(col)


def hash_embedder(dim: int = 64) -> EmbedderFactory:
    """Factory for the offline :class:`HashEmbedder`."""
    return lambda: HashEmbedder(dim)


def limited_embedder(factory: EmbedderFactory, max_chars: int) -> EmbedderFactory:
    """``factory``'s embedder with the input limit that hosted models have: a call with a
    text of more than ``max_chars`` characters raises ``ValueError``."""

    def build() -> Callable:
        embedder = factory()

        def embed(texts: list) -> list:
            if any(t is not None and len(t) > max_chars for t in texts):
                raise ValueError(f"a text has more than {max_chars} characters")
            return embedder(texts)

        return embed

    return build
