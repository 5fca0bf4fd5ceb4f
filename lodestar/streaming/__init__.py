"""Structured Streaming ingest of landed feed files (exactly once, restartable)."""
