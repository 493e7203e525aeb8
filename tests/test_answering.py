"""The answering job against a brute-force run of the same stand-ins."""

import numpy as np

from docsift.functions.embedding import HashEmbedder
from docsift.operators.retrieval import DEFAULT_TEMPLATE


def make_tables(spark):
    # Made-up chunks and questions, with a repeated question row, blank questions
    # and a question without tokens.
    chunks = spark.createDataFrame([
        (1, "How to descale the coffee machine: run the descale program."),
        (2, "Error E21 means the drain pump is blocked."),
        (3, "Clean the filter of the washing machine every month."),
        (4, "Error E21 means the drain pump is blocked."),
        (5, "The fridge light does not turn on: check the bulb."),
        (6, "?!"),
    ], "id long, text string")
    questions = spark.createDataFrame([
        (10, "what does error E21 mean"), (10, "what does error E21 mean"), (11, "   \t"), (12, None),
        (13, "???"), (14, "descale coffee {context}"),
    ], "query_id long, query string")
    return questions, chunks


def brute(questions, chunks, k=4):
    emb = HashEmbedder(64)
    cvec = {i: v for (i, _), v in zip(chunks, emb([t for _, t in chunks])) if v is not None}
    texts = dict(chunks)
    out = {}
    for qid, q in questions:
        if q is None or not q.strip():
            out[qid] = (q, None, None, None, "empty_question")
            continue
        v = emb([q])[0]
        hits = []
        if v is not None:
            d = {i: float(((np.asarray(c, float) - np.asarray(v, float)) ** 2).sum()) for i, c in cvec.items()}
            hits = sorted(d, key=lambda i: (round(d[i], 9), i))[:k]
        ctx = "\n\n".join(texts[i] for i in hits)
        prompt = DEFAULT_TEMPLATE.replace("{context}", ctx, 1).replace("{question}", q, 1) if "{context}" not in q else None
        if prompt is None:
            head, rest = DEFAULT_TEMPLATE.split("{context}")
            prompt = head + ctx + rest.replace("{question}", q)
        out[qid] = (q, ctx, prompt, " ".join(ctx.split()[:200]), None)
    return out


def test_hosted_models_without_settings_make_no_call(spark):
    from docsift.operators.hosted import HostedSettings, answer_with_hosted

    questions, chunks = make_tables(spark)
    rows = {r["query_id"]: (r["context"], r["answer"], r["error"])
            for r in answer_with_hosted(questions, chunks, HostedSettings()).collect()}
    assert rows[10] == (None, None, "missing_settings")
    assert rows[11] == (None, None, "empty_question")


def test_hosted_generator_decodes_predictions(monkeypatch):
    from docsift.operators import hosted

    # Made-up service replies, returned without any network call.
    replies = iter([["an answer"], [{"a": 1}], [[0.1, 0.2], [0.3, 0.4]]])
    monkeypatch.setattr(hosted, "_post", lambda url, payload, token_env, timeout_s: next(replies))
    settings = hosted.HostedSettings("http://embed.invalid", "http://generate.invalid")
    gen = hosted.HttpGenerator(settings)
    assert gen("p", "c", 200) == "an answer"
    assert gen("p", "c", 200) == '{"a":1}'
    assert hosted.HttpEmbedder(settings)(["x", None, "y"]) == [[0.1, 0.2], None, [0.3, 0.4]]
