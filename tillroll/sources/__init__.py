"""Readers and writers: input tables, the payment table, CSV files, databases and synthetic data."""
