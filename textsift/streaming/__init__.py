"""Structured Streaming jobs: ingest mail, score requests, keep labels and counts current."""
