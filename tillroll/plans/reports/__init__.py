"""Batch reports for all users: spend summaries, risk profiles, trends and dashboards."""
