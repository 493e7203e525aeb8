"""Replacing and removing manuals, and runs that overlap."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from docsift.plans.ingest import ingest_all_sources, parallel_ingest_runs

DAY = dt.timedelta(days=1)


def rows_of(table, *columns):
    return Counter(tuple(r) for r in table.select(*columns).collect())


def test_parallel_runs_add_what_one_run_adds(spark, data_root):
    folder = f"{data_root}/sf0.001"
    together = parallel_ingest_runs(spark, folder).collect()
    once = ingest_all_sources(spark, folder)
    assert Counter((r.source, r.chunk_no, r.text) for r in together) == rows_of(once, "source", "chunk_no", "text")
    earlier = spark.read.parquet(f"{folder}/chunk_store.parquet").agg(F.max("id"), F.max("batch_id")).first()
    assert len({r.id for r in together}) == len(together) and min(r.id for r in together) > earlier[0]
    assert min(r.batch_id for r in together) > earlier[1]
    assert len({(r.source, r.batch_id) for r in together}) == len({r.source for r in together})
