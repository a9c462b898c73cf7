"""Continuous versions of the staging and load jobs (Structured Streaming)."""
