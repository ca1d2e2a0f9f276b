"""Data quality checks for raw feeds and loaded tables."""
