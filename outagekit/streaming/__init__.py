"""Continuous and batch-by-batch jobs over an event log that keeps arriving."""
