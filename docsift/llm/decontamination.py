"""Finding benchmark questions in a corpus, also with other numbers, names or units.

Windows of words without case and punctuation are hashed and joined with those
of the benchmark, which finds every copy.  For changed copies, texts are also
brought to a template, where numbers, units and names are typed placeholders.
The values behind the placeholders of a window must map one to one, so a
question with its quantities exchanged is found while an unrelated text of the
same shape is not.  Everything runs as SQL expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import cut_lineage, read_table
from docsift.llm.repeats import keyed_texts, with_row_key

WINDOW = 13
# Shorter items are too common to drop a document for.
MIN_WORDS = 8
# Windows of all benchmark items up to which their table is sent to every task.
BROADCAST_WINDOWS = 1_000_000
# Written and short forms of units of money, time, length, weight, volume and data.
UNITS = (
    "bytes cent cents cm days dollar dollars euro euros feet foot ft gallons gb gram grams hour hours inch inches kb kg km "
    "kilograms kilometers lb lbs liter liters mb meter meters mg mile miles min minute minutes ml mm month months mph ounce "
    "ounces oz percent pound pounds second seconds week weeks yard yards year years"
).split()
_MARKS = ".,;:!?\"()[]*"
_NUMBER, _NAME, _UNIT = "\u0001", "\u0002", "\u0003"


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")


def _plain_words(text: Column) -> Column:
    """The words of ``text`` without case and punctuation, one for each word of its template."""
    return _words(F.translate(F.lower(text), _MARKS, ""))


def _values(text: Column) -> Column:
    """The words of ``text`` as written, one for each word of its template, which has none for free-standing marks."""
    return _words(F.regexp_replace(text, r"(?<!\S)[.,;:!?\"()\[\]*]+(?!\S)", ""))


def template_words(text: Column) -> Column:
    """Template of each word of ``text``, in order.

    A name is a capitalised word inside a sentence.  A text without words has
    one empty word.
    """
    # Only text inside a line tells a name from the start of a sentence.
    named = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )\p{Lu}\p{Ll}[^\s]*", _NAME)
    numbered = F.regexp_replace(named, r"(?<!\S)[$€£+-]?\d[^\s]*", _NUMBER)
    united = F.regexp_replace(F.lower(numbered), rf"(?<={_NUMBER} )(?:{'|'.join(UNITS)})(?=[\s.,;:!?)]|$)", _UNIT)
    return _words(F.translate(united, _MARKS, ""))


def _windows(words: Column, length: int) -> Column:
    """Hash of each window of ``length`` words; NULL when there is none."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))


def _one_to_one(ours: Column, theirs: Column, template: Column) -> Column:
    """Whether the values behind a window's placeholders map one to one."""
    pairs = F.filter(F.arrays_zip(ours.alias("o"), theirs.alias("t"), template.alias("k")), lambda x: x["k"].isin(_NUMBER, _NAME, _UNIT))
    both = F.size(F.array_distinct(F.transform(pairs, lambda x: F.struct(x["o"], x["t"]))))
    one = F.size(F.array_distinct(F.transform(pairs, lambda x: x["o"])))
    other = F.size(F.array_distinct(F.transform(pairs, lambda x: x["t"])))
    return (both == one) & (both == other)


def _common_windows(texts: DataFrame, words: Column, n: int, hashes: DataFrame) -> DataFrame:
    """``doc_key, at, hash``: the windows of ``n`` of the ``words`` of each text that are among ``hashes``."""
    keys = hashes.select("hash").distinct()
    if keys.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    # A column of its own, so that the words of each text are made once and not for every window.
    worded = texts.where(F.length("text") > 0).select("doc_key", words.alias("words"))
    return worded.select("doc_key", F.posexplode(_windows(F.col("words"), n)).alias("at", "hash")).join(keys, "hash")


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_key, id, item_id, windows, exact``: documents that hold ``window`` words in a row
    of a benchmark item, or the whole of a shorter one.

    ``windows`` counts the item's windows found and ``exact`` says whether all of them hold the
    item's own values.  Items without words match nothing, and windows that are mostly
    placeholders only their copies; NULL and empty documents hold nothing.
    Repeated documents and items each count.  Empty tables give an empty result.
    """
    texts = keyed_texts(docs, id_col, text_col)
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(r"[^\s.,;:!?\"()\[\]*]"))
    items = cut_lineage(items.select("item_id", template_words(F.col("text")).alias("words"), _plain_words(F.col("text")).alias("plain"), _values(F.col("text")).alias("item_values")))
    sizes = items.select(F.least(F.size("words"), F.lit(window)).alias("n")).distinct()
    lengths = sorted(r.n for r in sizes.collect())  # at most ``window`` numbers
    found = None
    for n in lengths:
        chosen = items.where(F.size("words") >= window if n == window else F.size("words") == n)
        copies = cut_lineage(chosen.select("item_id", F.posexplode(_windows(F.col("plain"), n)).alias("item_at", "hash")))
        copied = _common_windows(texts, _plain_words(F.col("text")), n, copies).select("doc_key", "hash").distinct()
        copied = copied.join(copies, "hash").join(texts.select("doc_key", "id"), "doc_key")
        copied = copied.select("doc_key", "id", "item_id", "item_at", F.lit(True).alias("same"))
        entries = chosen.select("item_id", "words", "item_values", F.posexplode(_windows(F.col("words"), n)).alias("item_at", "hash"))
        own = F.slice("words", F.col("item_at") + 1, n)
        slots = F.size(F.filter(own, lambda w: w.isin(_NUMBER, _NAME, _UNIT)))
        # Without placeholders only copies match.
        entries = entries.select(
            "item_id", "item_at", "hash", own.alias("template"), F.slice("item_values", F.col("item_at") + 1, n).alias("item_values")
        ).where((slots > 0) & (slots * 2 <= n))
        entries = cut_lineage(entries)
        hits = _common_windows(texts, template_words(F.col("text")), n, entries)
        hits = hits.groupBy("doc_key").agg(F.collect_set(F.struct("at", "hash")).alias("hits"))
        # The values themselves are read only from the few documents with a hit.
        held = texts.join(hits, "doc_key").select("doc_key", "id", _values(F.col("text")).alias("values"), F.explode("hits").alias("hit"))
        held = held.select("doc_key", "id", F.slice("values", F.col("hit.at") + 1, n).alias("values"), F.col("hit.hash").alias("hash"))
        matched = held.join(entries, "hash").where(_one_to_one(F.col("values"), F.col("item_values"), F.col("template")))
        plain = [F.translate(F.lower(F.array_join(c, " ")), _MARKS, "") for c in ("values", "item_values")]
        same = plain[0] == plain[1]
        part = copied.unionByName(matched.select("doc_key", "id", "item_id", "item_at", same.alias("same")))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return texts.select("doc_key", "id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(0).cast("long").alias("windows"), F.lit(True).alias("exact")).where("false")
    return found.groupBy("doc_key", "id", "item_id").agg(F.countDistinct("item_at").alias("windows"), F.min("same").alias("exact"))


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions they hold."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "windows", "exact")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a benchmark question.

    Items of fewer than ``min_words`` words, such as a bare answer, also occur where nobody
    copied them, so they drop no document; :func:`find_leaks` reports them.  Of repeated rows
    all go or none.  Documents without text stay, and an empty table or benchmark drops nothing.
    """
    long = benchmark.where(F.size(_plain_words(F.col("text").cast("string"))) >= min_words)
    keyed, key = with_row_key(docs)
    leaked = find_leaks(docs, long).select(F.col("doc_key").alias(key)).distinct()
    return keyed.join(leaked, key, "left_anti").select(*docs.columns)
