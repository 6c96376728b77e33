"""Retail sales, stock and warehouse allocation jobs on Apache Spark."""

__version__ = "0.1.0"
