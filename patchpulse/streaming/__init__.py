"""Incremental upkeep of change snapshots and reports with Structured Streaming."""
