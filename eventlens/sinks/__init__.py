"""Parquet sinks with exactly-once batch writes."""

from eventlens.sinks.tables import BatchTable, SnapshotTable, UpsertTable

__all__ = ["BatchTable", "SnapshotTable", "UpsertTable"]
