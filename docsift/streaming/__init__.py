"""Structured Streaming jobs: manual ingest and question answering as data arrives."""
