"""Streaming jobs: medallion ingest, stream joins, ordered replay and stateful steps."""
