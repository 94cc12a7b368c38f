"""Structured Streaming queries that incrementally update graphs, walks and embeddings."""
