"""Batch jobs that read inputs, apply operators and commit tables."""
