"""Readers and writers for tables with declared schemas, request feeds, text extracts and snapshots."""
