"""Structured Streaming jobs: ingestion and running statistics that survive restarts."""
