"""Idempotent batch jobs that take input and output locations."""
