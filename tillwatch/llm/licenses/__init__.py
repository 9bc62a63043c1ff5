"""Detect license texts and notices in documents, including rewrapped, edited or truncated ones."""
