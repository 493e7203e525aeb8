"""Column expressions for text checks and JSON request and reply bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set: the Unicode White_Space characters plus the four
# information separators U+001C..U+001F.  Java's \s under (?U) covers the former.
BLANK = r"(?U)\A[\s\x1c-\x1f]*\z"
WS_RUN = r"(?U)[\s\x1c-\x1f]+"
EMPTY_QUESTION = "empty_question"


def is_blank(text: Column) -> Column:
    """True when ``text`` is NULL, empty or only white space (never NULL itself)."""
    return text.isNull() | text.rlike(BLANK)


def guard_error(text: Column) -> Column:
    """``'empty_question'`` for NULL or blank questions, else NULL."""
    return F.when(is_blank(text), F.lit(EMPTY_QUESTION)).otherwise(F.lit(None).cast("string"))


def strip_ws(text: Column) -> Column:
    """Strip white space (Python ``str.strip`` sense) from both ends."""
    return F.regexp_replace(text, r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")


def fold_question(text: Column) -> Column:
    """Normal form for counting questions: white-space runs become one space,
    the ends are stripped and the text is lower-cased."""
    return F.lower(strip_ws(F.regexp_replace(text, WS_RUN, " ")))


def request_body(query: Column) -> Column:
    """Compact ``{"inputs":[q]}`` JSON request for one question."""
    return F.to_json(F.struct(F.array(query).alias("inputs")))


def decode_reply(body: Column, error_class: Column) -> tuple[Column, Column]:
    """``(answer, error)`` of one raw model reply.

    NULL body: the transport's error class, else ``no_response``.  Bad JSON:
    ``invalid_json``.  No usable first prediction: ``no_prediction``.  Otherwise
    the first prediction, as a string or, for other JSON values, compact JSON.
    """
    # The parser stops after the first value, so the body must also be the only element of an array.
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    whole = alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    parsed = F.when(whole, F.try_parse_json(body))
    first = F.try_variant_get(parsed, "$.predictions[0]", "variant")
    is_array = F.coalesce(
        F.schema_of_variant(F.try_variant_get(parsed, "$.predictions", "variant")).startswith("ARRAY"),
        F.lit(False),
    )
    first_is_null = first.isNull() | F.is_variant_null(first)
    as_text = F.when(
        F.schema_of_variant(first) == "STRING", F.try_variant_get(first, "$", "string")
    ).otherwise(F.to_json(first))
    error = (
        F.when(body.isNull(), F.coalesce(error_class, F.lit("no_response")))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(~is_array | first_is_null, F.lit("no_prediction"))
    )
    answer = F.when(error.isNull(), as_text)
    return answer, error


def word_tokens(text: Column) -> Column:
    """The words that the stand-in embedder counts: runs of Unicode letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1)
