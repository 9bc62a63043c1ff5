"""Streaming jobs for feed ingestion and delivery monitoring."""
