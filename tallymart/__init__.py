"""Cleaning, quality checks and marts for marketplace order data, on Apache Spark."""

__version__ = "0.1.0"
