"""Structured Streaming jobs: incremental ingest, streaming upsert, streaming enrichment."""
