"""Readers, writers and table-level copies: telemetry tables, delimited text,
snapshots and restores."""
