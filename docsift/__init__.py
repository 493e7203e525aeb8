"""docsift: document ingestion, retrieval and batch question answering on Apache Spark.

Every step is a ``DataFrame -> DataFrame`` function (or a small job that writes a
table), so a data team can chain them with ``DataFrame.transform`` and let
Catalyst plan the whole flow.  Python runs only inside Arrow-batched pandas UDFs
for the few steps Spark has no built-in for: recursive chunking, PDF text
extraction, the offline hashing embedder and model calls.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
