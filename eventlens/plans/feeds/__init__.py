"""Ingestion of raw feeds into typed tables, and data quality checks."""
