"""Structured Streaming jobs: page ingest, continuous extraction and request serving."""
