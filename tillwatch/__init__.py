"""Spark jobs for an online shop's nightly reports, streaming metrics and analytics."""

__version__ = "0.1.0"
