"""Analyses of product relationships in baskets and purchase histories."""
