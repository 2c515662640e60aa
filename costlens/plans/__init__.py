"""Composite plans: the report tables, the report build and billing ingest."""
