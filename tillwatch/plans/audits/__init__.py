"""Audits that find records the reports drop or miscount, and reconcile live and nightly metrics."""
