"""Readers: parquet tables, typed CSV snapshots and landing listings."""
