"""Readers for event logs and lookup tables, and writers for reports."""
