"""Tillhouse: contract-driven data quality and analytics for retail data, on Apache Spark."""

__version__ = "0.1.0"
