"""Structured Streaming jobs: the incrementally refreshed customer feature mart."""
