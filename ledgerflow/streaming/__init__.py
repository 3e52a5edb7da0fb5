"""Structured Streaming jobs: continuous ingest and running monthly totals."""
