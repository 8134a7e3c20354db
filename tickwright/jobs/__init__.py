"""Batch jobs that maintain stored tables. Each takes its inputs and folders as arguments."""
