"""Reusable DataFrame operators: key checks, first-wins deduplication, parent matching, top-k, geo."""
