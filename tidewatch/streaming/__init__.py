"""Structured Streaming jobs: line sources, live scoring, enrichment, ingest and monitoring."""
