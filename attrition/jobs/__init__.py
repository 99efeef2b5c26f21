"""Batch jobs that read stored inputs and write their outputs, invoked by the CLI."""
