"""PII detection and redaction using fixed patterns and candidates scored by gradient-boosted trees."""
