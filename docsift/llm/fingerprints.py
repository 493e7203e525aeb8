"""Document fingerprints that follow edit distance: order min-hash.

Each k-mer of words is numbered among its equals, so repeats count.  The
numbered k-mers are dealt to buckets by hash; a bucket's smallest ones, put
back in text order, are hashed together.  Two texts agree in a bucket only if
they share those k-mers in the same order, which set similarity would miss.
Everything is a SQL expression on one text at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import cut_lineage, read_table
from docsift.llm.ranking import ranked
from docsift.llm.repeats import keyed_texts

WORDS = 3
BUCKETS = 32
TOGETHER = 2
DIGITS = 4
# Thai, kana and Chinese characters, which are written without spaces: each is a word.
_UNSPACED = "([\\u0E00-\\u0E7F\\u3040-\\u30FF\\u3400-\\u9FFF])"


def _starts(items: str, same: str) -> Column:
    """Where the runs of equal field ``same`` begin in the sorted array column ``items``."""
    item = F.col(items)
    return F.filter(F.sequence(F.lit(1), F.size(item)), lambda i: (i == 1) | (F.get(item, i - 1)[same] != F.get(item, i - 2)[same]))


def _runs(items: str, starts: str) -> Column:
    """Slices of ``items`` from one start to the next."""
    after = F.size(items) + 1
    return F.transform(F.col(starts), lambda at, i: F.slice(F.col(items), at, F.coalesce(F.get(F.col(starts), i + 1), after) - at))


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """``texts`` plus the fingerprint of column ``text``: ``DIGITS`` hexadecimal digits per
    bucket, or as many dots for a bucket without k-mers.

    A text of fewer than ``WORDS`` words is one k-mer.
    """
    # Each step is a column of its own so that it is computed once per text, not per element.
    words = F.split(F.regexp_replace(F.col(text), _UNSPACED, "$1 "), " ")
    steps = texts.withColumn("_words", words)
    last = F.greatest(F.size("_words") - (WORDS - 1), F.lit(1))
    grams = F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(F.xxhash64(F.slice("_words", i, WORDS)).alias("gram"), i.alias("at")))
    steps = steps.withColumn("_grams", F.sort_array(grams)).drop("_words").withColumn("_starts", _starts("_grams", "gram"))

    def number(run: Column) -> Column:
        return F.transform(run, lambda g, n: F.struct(F.pmod(F.xxhash64(g["gram"], n), F.lit(BUCKETS)).alias("bucket"), F.xxhash64(n, g["gram"]).alias("key"), g["at"].alias("at")))

    numbered = F.sort_array(F.flatten(F.transform(_runs("_grams", "_starts"), number)))
    steps = steps.withColumn("_numbered", numbered).drop("_grams", "_starts").withColumn("_starts", _starts("_numbered", "bucket"))

    def together(run: Column) -> Column:
        least = F.sort_array(F.transform(F.slice(run, 1, TOGETHER), lambda g: F.struct(g["at"].alias("at"), g["key"].alias("key"))))
        return F.struct(F.get(run, F.lit(0))["bucket"].alias("bucket"), F.xxhash64(F.transform(least, lambda g: g["key"])).alias("hash"))

    chosen = F.map_from_entries(F.transform(_runs("_numbered", "_starts"), together))
    steps = steps.withColumn("_chosen", chosen).drop("_numbered", "_starts")
    digits = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(BUCKETS - 1).cast("long")),
        lambda b: F.when(
            F.array_contains(F.map_keys("_chosen"), b), F.right(F.lpad(F.hex(F.element_at("_chosen", b)), 16, "0"), F.lit(DIGITS))
        ).otherwise("." * DIGITS),
    )
    return steps.withColumn(name, F.array_join(digits, "")).drop("_chosen")


def likeness(a: str, b: str) -> Column:
    """Share of the buckets filled in either fingerprint on which both agree."""
    at = F.sequence(F.lit(1), F.lit(BUCKETS * DIGITS), F.lit(DIGITS))
    parts = F.transform(at, lambda i: F.struct(F.substring(F.col(a), i, F.lit(DIGITS)).alias("a"), F.substring(F.col(b), i, F.lit(DIGITS)).alias("b")))
    filled = F.filter(parts, lambda p: (p["a"] != "." * DIGITS) | (p["b"] != "." * DIGITS))
    return F.size(F.filter(filled, lambda p: p["a"] == p["b"])) / F.size(filled)


def fingerprints_with_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, to show how they react.

    The copy has the last half of its characters replaced by the beginning of
    the next text in descending id order (after the last one, the first).
    Returns ``id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  NULL counts as an empty text; NULL ids come last.
    Every row gives one row: of rows equal in id and text, each but the last is followed by
    its copy.  A single row is its own next one, and an empty table gives an empty result.
    """
    texts = keyed_texts(docs, id_col, text_col)
    sizes = texts.select("doc_key", "id", F.length("text").alias("n_chars")).distinct()
    order = cut_lineage(ranked(sizes, F.col("id").desc_nulls_last(), F.col("doc_key")).select("doc_key", "rank", "n_chars"))
    total = order.count()
    # ``taker`` is the document before this one, which takes its first ``take`` characters.
    before = order.select(((F.col("rank") + 1) % max(total, 1)).alias("rank"), F.col("doc_key").alias("taker"), F.floor(F.col("n_chars") / 2).cast("int").alias("take"))
    placed = order.join(before, "rank").select("doc_key", "taker", "take")
    once = texts.groupBy("doc_key").agg(F.first("id").alias("id"), F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    marked = with_fingerprint(once.join(placed, "doc_key"), "text", "fingerprint")

    # Each document sends its kept half to itself and its beginning to its taker, so a text moves once more, in halves.
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    own = F.struct("id", n_chars.cast("long").alias("n_chars"), "fingerprint", F.substring(F.col("text"), F.lit(1), n_chars - half).alias("kept"))

    def following(size: Column) -> Column:
        return F.struct("fingerprint", F.substring(F.col("text"), F.lit(1), size).alias("begin"))

    def parcel(key: str, times: Column, own: Column | None, following: Column | None) -> Column:
        nothing = F.lit(None)
        return F.struct(F.col(key).alias("key"), times.alias("times"), (nothing if own is None else own).alias("own"), (nothing if following is None else following).alias("next"))

    one, more = F.lit(0).cast("long"), F.col("copies") - 1
    parcels = F.array(parcel("doc_key", one, own, None), parcel("taker", one, None, following(F.col("take"))))
    copies = F.array(parcel("doc_key", more, own, following(half)))
    sent = marked.select(F.explode(F.when(more > 0, F.concat(parcels, copies)).otherwise(parcels)).alias("p")).select("p.*")
    met = sent.groupBy("key", "times").agg(F.first("own", ignorenulls=True).alias("own"), F.first("next", ignorenulls=True).alias("next"))
    edited = met.select("times", "own.*", F.col("next.fingerprint").alias("next_fingerprint"), F.concat("own.kept", "next.begin").alias("edited")).drop("kept")
    found = with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "times", "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
    return found.withColumn("times", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("times", F.lit(1))))).drop("times")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how near each is to an edited copy and to its neighbour."""
    return fingerprints_with_edits(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
