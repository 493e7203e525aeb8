"""Scalar building blocks: the recursive chunker, the hashing embedder and text helpers."""
