"""Jobs that compose operators and write tables: ingest, indexing and answering."""
