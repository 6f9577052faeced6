"""PII detection using patterns for fixed formats and a skip-chain CRF for context-dependent entities."""
