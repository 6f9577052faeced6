"""Fuzzy passage deduplication: remove near-duplicates of passages in earlier documents using seed-chain-align."""
