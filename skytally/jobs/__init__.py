"""Batch jobs that run operators and write the results to topics and tables."""
