"""Warehouse jobs: loads, reports, integrity, maintenance, storage and models."""
