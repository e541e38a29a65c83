"""Structured Streaming jobs: ingest of arriving files, search of arriving
requests and upsert of arriving batches."""
