"""Streaming jobs for the order feed."""
