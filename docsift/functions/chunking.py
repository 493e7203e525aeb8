"""Recursive character chunking.

The rule, with the defaults used everywhere in this package (separators
``"\\n\\n", "\\n", " ", ""``, size 1000, overlap 200, lengths in code points):

1. Split on the first separator that occurs in the text (the empty separator
   always matches and splits into characters).  Cut before every occurrence so
   the separator starts the next piece; drop empty pieces.
2. Gather consecutive pieces shorter than ``size`` into a run.  A piece of
   ``size`` or more closes the run and is split again with the later
   separators; with none left it is kept whole.
3. A run is packed greedily into windows of at most ``size`` characters.  After
   a window is emitted, the next one starts with the longest tail of whole
   pieces that is at most ``overlap`` long and leaves room for the next piece.
4. Windows are stripped of white space at both ends; blank ones are dropped.

The pure-Python :func:`split_text` is the per-row helper; :func:`chunk_array`
wraps it as an Arrow-batched pandas UDF so it runs on executors.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from docsift.io import ship_package

DEFAULT_SEPARATORS = ("\n\n", "\n", " ", "")
DEFAULT_SIZE = 1000
DEFAULT_OVERLAP = 200


def _split_keep_start(text: str, sep: str) -> list[str]:
    """Cut ``text`` before each occurrence of ``sep``; the separator opens the next piece."""
    if sep == "":
        return list(text)
    parts = text.split(sep)
    pieces = [parts[0]] if parts[0] else []
    pieces.extend(sep + p for p in parts[1:])
    return pieces


def _pack(pieces: list[str], size: int, overlap: int, out: list[str], window: list[str] | None = None,
          more: bool = False) -> None:
    """Greedy packing of short pieces into overlapping windows.  ``window`` holds what an
    earlier call left open; with ``more`` pieces to come the last window stays open in it."""
    window = [] if window is None else window
    start = 0  # index of the first live piece in ``window``
    total = sum(map(len, window))
    for piece in pieces:
        n = len(piece)
        if total + n > size and total > 0:
            _emit("".join(window[start:]), out)
            while total > overlap or (total + n > size and total > 0):
                total -= len(window[start])
                start += 1
        window.append(piece)
        total += n
    if more:
        del window[:start]
    elif total > 0:
        _emit("".join(window[start:]), out)


def _emit(chunk: str, out: list[str]) -> None:
    chunk = chunk.strip()
    if chunk:
        out.append(chunk)


def _split(text: str, separators: tuple[str, ...], size: int, overlap: int, out: list[str]) -> None:
    sep = separators[-1]
    rest: tuple[str, ...] = ()
    for i, s in enumerate(separators):
        if s == "":
            sep = s
            break
        if s in text:
            sep = s
            rest = separators[i + 1:]
            break
    run: list[str] = []
    for piece in _split_keep_start(text, sep):
        if len(piece) < size:
            run.append(piece)
            continue
        if run:
            _pack(run, size, overlap, out)
            run = []
        if rest:
            _split(piece, rest, size, overlap, out)
        else:
            out.append(piece)
    if run:
        _pack(run, size, overlap, out)


def split_text(
    text: str | None,
    size: int = DEFAULT_SIZE,
    overlap: int = DEFAULT_OVERLAP,
    separators: tuple[str, ...] = DEFAULT_SEPARATORS,
) -> list[str]:
    """Chunks of one text, in order.  ``None`` or blank text gives ``[]``."""
    if not 0 <= overlap < size:
        raise ValueError("chunking needs 0 <= overlap < size")
    if text is None or not text.strip():
        return []
    out: list[str] = []
    _split(text, tuple(separators), size, overlap, out)
    return out


class LineChunks:
    """Chunks of a text that arrives in lines: those that :func:`split_text` cuts from the lines
    joined by single spaces.  Only the open window is kept, however long the text.  No line may
    hold a line feed, which would have to be looked for in the whole text first."""

    def __init__(self, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP):
        self.size, self.overlap = size, overlap
        self.window: list[str] = []
        self.begun = False

    def add(self, lines: list[str]) -> list[str]:
        """The chunks that the next ``lines`` complete."""
        out: list[str] = []
        run: list[str] = []
        for piece in _split_keep_start(" ".join(["", *lines] if self.begun else lines), " "):
            if len(piece) < self.size:
                run.append(piece)
                continue
            _pack(run, self.size, self.overlap, out, self.window)
            self.window, run = [], []
            _split(piece, ("",), self.size, self.overlap, out)
        _pack(run, self.size, self.overlap, out, self.window, more=True)
        self.begun = True
        return out

    def end(self) -> list[str]:
        """The last chunk, if any."""
        out: list[str] = []
        _pack([], self.size, self.overlap, out, self.window)
        return out


def chunk_array(
    text: Column | str,
    size: int = DEFAULT_SIZE,
    overlap: int = DEFAULT_OVERLAP,
    separators: tuple[str, ...] = DEFAULT_SEPARATORS,
) -> Column:
    """``array<string>`` column of the chunks of ``text``, one result per input row."""
    if not 0 <= overlap < size:
        raise ValueError("chunking needs 0 <= overlap < size")
    seps = tuple(separators)

    @pandas_udf("array<string>")
    def _chunks(texts: pd.Series) -> pd.Series:
        return pd.Series([split_text(t, size, overlap, seps) for t in texts])

    ship_package()
    col = F.col(text) if isinstance(text, str) else text
    return _chunks(col)
