"""Streaming jobs for the host feed."""
