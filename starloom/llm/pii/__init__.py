"""PII detection and redaction: regex generators find candidate spans, and gradient-boosted trees classify them."""
