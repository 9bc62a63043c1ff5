"""Batch jobs. Each takes a SparkSession and a warehouse source and returns its result as a DataFrame."""
