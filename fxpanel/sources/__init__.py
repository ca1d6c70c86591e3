"""Readers with declared schemas, CSV ingest and writers."""
