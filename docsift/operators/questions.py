"""Question intake, guarding, request export and frequency ranking.

Rows of the question table that share a ``query_id`` are resent copies of one
question; every operator here collapses them with one hash-partitioned
``dropDuplicates`` (partial aggregation on the map side, then one shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions.text import fold_question, guard_error, request_body


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per ``query_id`` (copies of a question are identical)."""
    return questions.dropDuplicates(["query_id"])


def question_guard(questions: DataFrame) -> DataFrame:
    """``query_id, query, error``: ``error`` is ``'empty_question'`` for NULL or
    white-space-only questions; the query passes on untrimmed."""
    return distinct_questions(questions.select("query_id", "query")).select(
        "query_id", "query", guard_error(F.col("query")).alias("error")
    )


def valid_questions(questions: DataFrame) -> DataFrame:
    """Questions passing the guard, one row per ``query_id``."""
    return question_guard(questions).where(F.col("error").isNull()).select("query_id", "query")


def question_intake(questions: DataFrame) -> DataFrame:
    """All columns of each distinct question plus ``error`` and ``lag_seconds``
    (``received_at - asked_at`` in seconds); late rows are kept."""
    lag = (F.unix_micros("received_at") - F.unix_micros("asked_at")) / F.lit(1_000_000.0)
    return distinct_questions(questions).select(
        "query_id", "session_id", "channel", "asked_at", "received_at", "query",
        guard_error(F.col("query")).alias("error"),
        lag.cast("double").alias("lag_seconds"),
    )


def write_intake(intake: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted questions and the quarantine of rejected ones as two tables;
    returns the rows of both, read back."""
    intake.where(F.col("error").isNull()).drop("error").write.mode("overwrite").parquet(accepted_path)
    intake.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    read = intake.sparkSession.read
    accepted = read.parquet(accepted_path).withColumn("error", F.lit(None).cast("string"))
    return accepted.unionByName(read.parquet(quarantine_path)).select(*intake.columns)


def request_encode(questions: DataFrame) -> DataFrame:
    """``query_id, request``: the compact JSON serving request of each valid question."""
    return valid_questions(questions).select("query_id", request_body(F.col("query")).alias("request"))


def conversation_questions(conversations: DataFrame) -> DataFrame:
    """Every user turn as an independent question with its guard error and
    serving request (NULL when rejected).  History is never read."""
    users = conversations.where(F.col("role") == "user")
    err = guard_error(F.col("text"))
    return users.select(
        "conv_id", "turn", F.col("text").alias("query"), err.alias("error"),
        F.when(err.isNull(), request_body(F.col("text"))).alias("request"),
    )


def frequent_questions(questions: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` normal forms of valid questions by distinct askers.

    The per-form aggregate is a two-phase hash aggregate, so a form asked by one
    hot session is pre-aggregated on the map side.  The rank is a global top-k:
    ``WindowGroupLimit`` keeps only ``k`` rows per partition before the single
    final ordering.
    """
    valid = distinct_questions(questions).where(guard_error(F.col("query")).isNull())
    per_form = valid.groupBy(fold_question(F.col("query")).alias("norm_query")).agg(
        F.count("query_id").alias("asks"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("asked_at").alias("first_asked"),
        F.max("asked_at").alias("last_asked"),
    )
    top = per_form.orderBy(F.col("asks").desc(), F.col("norm_query").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("asks").desc(), F.col("norm_query").asc()))
    return top.select(rank.cast("int").alias("rank"), "norm_query", "asks", "sessions", "first_asked", "last_asked")


# Reference SQL (DuckDB dialect, tables as views) stating what the question
# operators return; the tests compare the DataFrame operators with it.
_BLANK_SQL = (r"(query IS NULL OR regexp_full_match(query, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}"
              r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))")

QUESTION_GUARD_SQL = f"""
SELECT query_id, query, CASE WHEN {_BLANK_SQL} THEN 'empty_question' END AS error
FROM (SELECT DISTINCT query_id, query FROM questions)
"""

FREQUENT_QUESTIONS_SQL = f"""
WITH q AS (SELECT DISTINCT query_id, session_id, asked_at, query FROM questions WHERE NOT {_BLANK_SQL}),
f AS (
  SELECT lower(trim(regexp_replace(query, '[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+', ' ', 'g'))) AS norm_query,
         query_id, session_id, asked_at FROM q),
g AS (SELECT norm_query, count(DISTINCT query_id) AS asks, count(DISTINCT session_id) AS sessions,
             min(asked_at) AS first_asked, max(asked_at) AS last_asked FROM f GROUP BY norm_query)
SELECT CAST(row_number() OVER (ORDER BY asks DESC, norm_query COLLATE "binary") AS INTEGER) AS rank, *
FROM g QUALIFY rank <= 100
"""
