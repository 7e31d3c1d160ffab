"""Conversion prediction for search-ad click logs, on Spark."""

__version__ = "0.1.0"
