"""Readers and writers for text logs, Parquet tables, stored outputs and score files."""
