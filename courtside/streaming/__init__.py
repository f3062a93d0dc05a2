"""Structured Streaming ingest of game logs with restart-safe upserts."""
