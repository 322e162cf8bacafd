"""Structured Streaming jobs that incrementally update snapshots and reports as requests arrive."""
