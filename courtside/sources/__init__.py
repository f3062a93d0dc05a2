"""Readers and writers: the landed archive, season-pruned ingest, and CSV files."""
