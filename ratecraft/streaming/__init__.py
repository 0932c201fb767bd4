"""Structured Streaming jobs: drop-file ingest and per-movie rating statistics."""
