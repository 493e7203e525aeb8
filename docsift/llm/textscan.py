"""Vectorised scans of whole texts inside Arrow tasks.

A batch of texts is cut into blocks small enough for a processor's cache; every block is one
byte array with document offsets, so hashing and windowing run as a few NumPy
passes over the block instead of a Python loop per word.  A text longer than a
block is a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
# An odd multiplier has an inverse modulo 2**64, which moves a substring's hash to position 0.
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` per block; NULL counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a splitmix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _POWERS.get(which)
    if have is None or len(have[0]) <= n:
        tables = []
        for base in (_BASES[which], pow(_BASES[which], -1, 1 << 64)):
            table = np.full(n + 1, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        have = (tables[0], tables[1])
        if n <= 4 * BLOCK_BYTES:
            _POWERS[which] = have
    return have


class PrefixHash:
    """Polynomial prefix hashes of a symbol sequence: any substring in constant time.

    ``which`` picks one of two independent hashes; comparing both verifies that
    a match is no collision.
    """

    def __init__(self, symbols: np.ndarray, which: int = 0) -> None:
        n = len(symbols)
        power, self._inverse = _powers(which, n)
        codes = mix(symbols.astype(np.uint64) + np.uint64(1 + 977 * which)) if symbols.dtype != np.uint8 else (
            mix(np.arange(1 + 977 * which, 257 + 977 * which, dtype=np.uint64))[symbols]
        )
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * power[:n], out=self._prefix[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self._prefix[start + length] - self._prefix[start]) * self._inverse[start]

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` symbols."""
        n = len(self._prefix) - length
        return (self._prefix[length:] - self._prefix[:n]) * self._inverse[:n]


def words(data: np.ndarray, offsets: np.ndarray, fold_ascii: bool = False) -> tuple[np.ndarray, ...]:
    """``(start, end, hash, word offsets per document)`` of the runs of bytes other
    than space and U+0009 to U+000D; the hash is that of the word's bytes."""
    if fold_ascii:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    before = np.r_[False, inside[:-1]]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    hashes = mix(PrefixHash(data).of(start, end - start)) if len(start) else np.zeros(0, np.uint64)
    return start, end, hashes, np.searchsorted(start, offsets)


def minimizer_runs(hashes: np.ndarray, offsets: np.ndarray, window: int, k: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share the first place of their smallest k-gram.

    ``hashes`` holds the hash of every k-gram of a block.  Equal windows have
    the same smallest k-gram, so two equal windows always fall into runs with
    equal ``anchor``.  Returns ``(anchor, first window, last window)``.
    """
    none = np.zeros(0, np.int64)
    size = int(offsets[-1])
    if size < window:
        return none.astype(np.uint64), none, none
    low, span, width = hashes, 1, window - k + 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    valid = np.zeros(size + 1, np.int8)
    long = np.diff(offsets) >= window
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - window + 1, -1)
    valid = np.cumsum(valid[: len(low)]).astype(bool)
    new = np.ones(len(low), bool)
    # A window that starts at its anchor is the last one to hold it.
    new[1:] = (low[1:] != low[:-1]) | (hashes[: len(low) - 1] == low[:-1])
    new[offsets[:-1][offsets[:-1] < len(low)]] = True
    new[1:] |= valid[1:] != valid[:-1]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(low)] - 1
    keep = valid[first]
    return low[first[keep]], first[keep], last[keep]
