"""Batch jobs that compose operators and publish tables, logs and rejected records to a warehouse."""
