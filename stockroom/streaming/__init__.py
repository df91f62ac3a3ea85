"""Structured Streaming jobs: running aggregates, de-duplication, alerts,
enrichment and refreshing the published fact when snapshot files land."""
