"""Structured Streaming jobs that keep billing tables and aggregates current."""
