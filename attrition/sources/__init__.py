"""Readers and writers for input tables, delimited text, staging tables and upsert tables."""
