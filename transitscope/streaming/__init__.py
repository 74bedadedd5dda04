"""Structured Streaming jobs: ingest trip lines as files land, keep density counts current."""
