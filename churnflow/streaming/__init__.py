"""Structured Streaming jobs: de-duplication, scoring, running counts, CSV ingest."""
