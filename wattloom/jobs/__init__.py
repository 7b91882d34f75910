"""Batch jobs that read from paths and write tables. Each is safe to rerun after a failure."""
