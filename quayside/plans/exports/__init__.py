"""History extracts for downstream consumers."""
