"""Readers with explicit schemas for every input table."""
