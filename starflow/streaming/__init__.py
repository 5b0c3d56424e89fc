"""Structured Streaming jobs over the poll log."""
