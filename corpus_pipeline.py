"""Cleaning of a document corpus for language-model training, stage by stage.

Toxic documents go, one of each group of near duplicates stays, byte strings
repeated across documents are cut, documents that hold benchmark questions go,
and the rest is encoded.  Each stage reads what the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.io import fresh_dir, read_table
from docsift.llm import bpe, decontamination, jaccard_join, suffix_dedup, toxicity


# Bytes that a passage of 50 words has at least, if its words have four letters on average.
PASSAGE_BYTES = 250


def toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents scored as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return jaccard_join.keep_one_each(docs, size=5, percent=80)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of about 50 words or more that occurs more than once."""
    return suffix_dedup.cut_repeated(docs, length=PASSAGE_BYTES)


def benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    return decontamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left; ``decoded`` is the text that the ids stand for."""
    # Smaller blocks than usual, as executors still hold memory of the earlier stages.
    found = bpe.encode_decode(docs, bpe.tokenizer_definition(), block_chars=3_000_000)
    return found.select(F.col("id").alias("doc_id"), "n_tokens", "token_ids", "decoded")


STAGES = [
    ("toxicity", toxic_documents),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("benchmark questions", benchmark_questions),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-stage{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
