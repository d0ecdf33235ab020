"""Structured Streaming jobs: incremental Bronze ingestion and first-arrival order counts."""
