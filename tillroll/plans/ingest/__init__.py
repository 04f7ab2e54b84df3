"""Ingestion of raw uploads into typed, deduplicated payments, with audits of rejected and skipped data."""
