"""Structured Streaming jobs: ingestion, confirmation state, SLO state, detector loop."""
