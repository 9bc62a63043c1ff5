"""Intermediate datasets for debugging the reports and streaming metrics."""
