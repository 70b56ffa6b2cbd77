"""Fault injection, and scoring of data quality checks against the injected faults."""
