"""Batch jobs that persist their results and are safe to retry after a failure."""
