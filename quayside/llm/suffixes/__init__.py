"""Exact byte-level substring deduplication using external-memory suffix arrays."""
