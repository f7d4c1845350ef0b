"""Structured Streaming jobs: topic ingest, silver upserts, request scoring, live metrics."""
