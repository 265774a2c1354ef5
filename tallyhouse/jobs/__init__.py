"""Batch jobs that write or publish data. Each is safe to retry after a failure."""
