"""Structured Streaming ingest: one message stream feeding every output table."""
