"""Batch jobs that clean feeds and update warehouse tables."""
