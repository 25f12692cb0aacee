"""Structured Streaming ingest of fetched files."""
