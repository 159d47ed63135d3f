"""Idempotent jobs that modify stored tables and record their results."""
