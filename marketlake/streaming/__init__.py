"""Structured Streaming jobs: continuous loads, deduplication, running aggregates and alerts."""
