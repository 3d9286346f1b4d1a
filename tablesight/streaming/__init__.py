"""Structured Streaming jobs: continuous ingest, latest-state views and request validation."""
