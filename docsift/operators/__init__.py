"""DataFrame operators over questions, replies, chunks and vectors."""
