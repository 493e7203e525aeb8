"""Hosted embedding and instruction models called over HTTP.

Both services take the serving request ``{"inputs": [...]}`` and answer
``{"predictions": [...]}``.  Endpoints come from :class:`HostedSettings`; the
bearer token is read on the executor from the environment variable the
settings name, so it is never part of a plan, a saved job or a log.  Calls use
the standard library only and time out after ``timeout_s`` seconds; failures
surface as the exception class name through the answering job's error capture.
"""

from __future__ import annotations

import json
import os
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.operators import answering as an

ENV_EMBED_URL = "DOCSIFT_EMBED_URL"
ENV_GENERATE_URL = "DOCSIFT_GENERATE_URL"
ENV_TOKEN_NAME = "DOCSIFT_TOKEN_ENV"


@dataclass
class HostedSettings:
    embed_url: str | None = None
    generate_url: str | None = None
    token_env: str | None = None
    max_tokens: int = an.DEFAULT_MAX_TOKENS
    timeout_s: float = an.DEFAULT_TIMEOUT_S

    @staticmethod
    def from_environment() -> HostedSettings:
        return HostedSettings(os.environ.get(ENV_EMBED_URL), os.environ.get(ENV_GENERATE_URL),
                              os.environ.get(ENV_TOKEN_NAME))

    @property
    def complete(self) -> bool:
        return bool(self.embed_url and self.generate_url)


def _post(url: str, payload: dict, token_env: str | None, timeout_s: float) -> list:
    headers = {"Content-Type": "application/json"}
    token = os.environ.get(token_env) if token_env else None
    if token:
        headers["Authorization"] = f"Bearer {token}"
    req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"), headers=headers, method="POST")
    with urllib.request.urlopen(req, timeout=timeout_s) as resp:
        body = json.loads(resp.read().decode("utf-8"))
    preds = body.get("predictions") if isinstance(body, dict) else None
    if not isinstance(preds, list):
        raise ValueError("no predictions in reply")
    return preds


class HttpEmbedder:
    """Embeds a batch of texts with one request; ``None`` texts stay ``None``."""

    def __init__(self, settings: HostedSettings, model: str = "hosted"):
        self.settings = settings
        self.model = model

    def __call__(self, texts: list) -> list:
        todo = [t for t in texts if t is not None]
        vecs = iter(_post(self.settings.embed_url, {"inputs": todo}, self.settings.token_env,
                          self.settings.timeout_s) if todo else [])
        return [None if t is None else next(vecs) for t in texts]


class HttpGenerator:
    """One request per prompt, capped at ``max_tokens`` output tokens."""

    def __init__(self, settings: HostedSettings):
        self.settings = settings

    def __call__(self, prompt: str, context: str | None, max_tokens: int):
        preds = _post(self.settings.generate_url, {"inputs": [prompt], "max_tokens": max_tokens},
                      self.settings.token_env, self.settings.timeout_s)
        first = preds[0] if preds else None
        if first is None:
            raise ValueError("empty prediction")
        return first if isinstance(first, str) else json.dumps(first, separators=(",", ":"))


def answer_with_hosted(questions: DataFrame, chunks: DataFrame, settings: HostedSettings,
                       job: an.AnswerJob | None = None) -> DataFrame:
    """Answers with the hosted models; without complete settings no call is
    made and every valid question gets ``'missing_settings'``."""
    job = job or an.AnswerJob()
    if not settings.complete:
        guarded = an.guarded_questions(questions)
        return guarded.select(
            "query_id", "query", F.lit(None).cast("string").alias("context"), F.lit(None).cast("string").alias("prompt"),
            F.lit(None).cast("string").alias("answer"), F.coalesce("guard", F.lit(an.MISSING_SETTINGS)).alias("error"))
    an.EMBEDDERS["hosted"] = lambda: HttpEmbedder(settings)
    an.GENERATORS["hosted"] = lambda: HttpGenerator(settings)
    hosted = an.AnswerJob(template=job.template, k=job.k, embedder="hosted",
                          settings=an.ModelSettings("hosted", settings.max_tokens, settings.timeout_s),
                          cells=job.cells, nprobe=job.nprobe, seed=job.seed)
    return an.answer_plan(hosted, questions, chunks)
