"""Structured Streaming jobs: running aggregates, exactly-once appends and file ingestion."""
