"""Idempotent batch jobs that take DataFrames and write warehouse tables."""
