"""Batch jobs that read stored tables, apply the operators and write the results."""
