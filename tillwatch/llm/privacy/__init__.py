"""Pseudonymize personal data (PII) with realistic surrogates derived from a secret key."""
