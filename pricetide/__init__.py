"""Retail price monitoring on Spark: from search responses to price history, signals and alerts."""

__version__ = "0.1.0"
