"""Incremental ingestion: reading streams and keyed upserts into layer tables."""
