"""Readers and writers for raw files, snapshots and stored tables."""
