"""Byte-pair encoding and decoding of a corpus through a table of distinct words.

A word, here what stands between white space, is encoded the same way wherever it
stands, so each distinct word is encoded once.  Texts are packed into compressed
blocks.  A block sends each of its distinct words to the task that keeps this part
of the word table, gets the word's ids back, and puts them in the order of its texts.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docsift.io import read_table

BLOCK_CHARS = 24_000_000
# Python's own split also breaks at these, which are no white space for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, list[str]]:
    """The tokenizer and the strings of its special tokens."""
    # Spark already runs a task on each core; threads of the tokenizer would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]


@lru_cache(maxsize=2)
def _pieces(definition: str) -> list[str]:
    """The table of pieces by id."""
    known = {i: piece for piece, i in _tokenizer(definition)[0].get_vocab(with_added_tokens=True).items()}
    return [known.get(i, "") for i in range(max(known, default=-1) + 1)]


def split_words(text: str, special: list[str]) -> list[str]:
    """The words of ``text``; ASCII letters are lower-cased, as the tokenizer does, where
    that makes no special token."""
    if text.isascii():
        folded = text.lower()
        text = text if any(token in folded for token in special) else folded
    return _SPACE.findall(text) if _SEPARATORS.search(text) else text.split()


def _by_part(texts: list[str], special: list[str], parts: int) -> dict[int, list[str]]:
    """The distinct words of a block by part of the word table, in a fixed order."""
    found: dict[int, list[str]] = {}
    for word in dict.fromkeys(word for text in texts for word in split_words(text, special)):
        found.setdefault(zlib.crc32(word.encode()) % parts, []).append(word)
    return found


def _pack(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    """``block, ids, texts``: compressed blocks of neighbouring rows."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            ids = pa.concat_arrays([h[0] for h in held])
            texts = pa.concat_arrays([h[1] for h in held])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.schema([("text", texts.type)])) as out:
                out.write_batch(pa.RecordBatch.from_arrays([texts], ["text"]))
            packed = zstandard.compress(sink.getvalue(), 3)
            name = int.from_bytes(hashlib.blake2b(packed + str(ids[0]).encode(), digest_size=8).digest(), "little", signed=True)
            lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            return pa.RecordBatch.from_arrays([pa.array([name]), lists, pa.array([packed], pa.binary())], ["block", "ids", "texts"])

        held, size = [], 0
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
            first = 0
            while first < len(texts):
                last = int(np.searchsorted(offsets, offsets[first] + block_chars - size, "right")) - 1
                last = min(max(last, first + 1), len(texts))
                held.append((batch.column(0).slice(first, last - first), texts.slice(first, last - first)))
                size += int(offsets[last] - offsets[first])
                first = last
                if size >= block_chars or first < len(texts):
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"block long, ids array<{kind}>, texts binary")


def _unpack(packed: pa.Scalar) -> list[str]:
    with pa.ipc.open_stream(zstandard.decompress(packed.as_py())) as stream:
        return stream.read_all().column("text").to_pylist()


def encode_decode(
    docs: DataFrame, definition: str, *, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``id, n_tokens, token_ids, decoded`` of each whole text.

    ``definition`` is a tokenizer's JSON.  ``token_ids`` holds the decimal ids
    joined by one space, ``decoded`` the pieces joined by one space, as the
    tokenizer decodes without a decoder.  NULL counts as an empty text, which
    has no ids.  Every row of ``docs`` gives one row.
    """
    spark = docs.sparkSession
    names = spark.sparkContext.broadcast(definition)  # one vocabulary, a few megabytes
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _pack(docs, id_col, text_col, block_chars).repartition("block")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, special = _tokenizer(names.value)
        for batch in batches:
            for block, packed in zip(batch.column("block"), batch.column("texts"), strict=True):
                found = _by_part(_unpack(packed), special, parts)
                lines = pa.array(["\n".join(words) for words in found.values()], pa.string())
                yield pa.RecordBatch.from_arrays([pa.repeat(block, len(found)), pa.array(list(found), pa.int32()), lines], ["block", "part", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, _ = _tokenizer(names.value)
        table: dict[str, str] = {}
        for batch in batches:
            for row in range(len(batch)):
                words = batch.column("words")[row].as_py().split("\n")
                new = [word for word in words if word not in table]
                for at in range(0, len(new), 10_000):
                    found = tokenizer.encode_batch_fast(new[at : at + 10_000], add_special_tokens=False)
                    table.update(zip(new[at : at + 10_000], (" ".join(map(str, e.ids)) for e in found), strict=True))
                ids = pa.array(["\n".join([table[word] for word in words])], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).select(["block", "part"]).columns, ids], ["block", "part", "word_ids"])

    # All columns, as below: so Spark moves the blocks once for both uses.
    asked = blocks.mapInArrow(ask, "block long, part int, words string")
    answers = asked.repartition(parts, "part").mapInArrow(encode, "block long, part int, word_ids string")

    def order(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        """The ids of a block's texts; a block that came twice has equal answers twice."""
        _, special = _tokenizer(names.value)
        pieces = _pieces(names.value)
        found = dict(zip(answers.column("part").to_pylist(), answers.column("word_ids").to_pylist(), strict=True))
        out = []
        for row in range(len(blocks)):
            ids, texts = blocks.column("ids")[row].values, _unpack(blocks.column("texts")[row])
            known: dict[str, str] = {}
            for part, words in _by_part(texts, special, parts).items():
                known.update(zip(words, found[part].split("\n"), strict=True))
            # Each id of a distinct word is looked up in the table of pieces, whose row numbers are the ids.
            spelled = {word: " ".join([pieces[int(i)] for i in ids.split()]) for word, ids in known.items()}
            for at in range(0, len(texts), 500):
                split = [split_words(text, special) for text in texts[at : at + 500]]
                # A word can have no ids when the vocabulary lacks all its symbols.
                lines = [" ".join(filter(None, map(known.__getitem__, words))) for words in split]
                decoded = [" ".join(filter(None, map(spelled.__getitem__, words))) for words in split]
                counts = pa.array([line.count(" ") + 1 if line else 0 for line in lines], pa.int64())
                columns = [ids.slice(at, len(lines)), counts, pa.array(lines, pa.string()), pa.array(decoded, pa.string())]
                out.append(pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "token_ids", "decoded"]))
        return pa.Table.from_batches(out)

    kind = docs.schema[id_col].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        order, f"id {kind}, n_tokens long, token_ids string, decoded string")


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """JSON of the tokenizer ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    found = encode_decode(read_table(spark, folder, "documents"), tokenizer_definition())
    return found.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
