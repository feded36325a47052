"""Spark jobs that turn crypto-asset price feeds into a versioned history, reports and data quality checks."""

__version__ = "0.1.0"
