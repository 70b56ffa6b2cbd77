"""Batch jobs. Each takes ``(spark, source)``, plus a ``warehouse`` if it writes output."""
