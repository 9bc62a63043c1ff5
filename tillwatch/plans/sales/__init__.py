"""Analyses of revenue, best sellers and buyers."""
