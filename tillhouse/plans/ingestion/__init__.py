"""Ingestion from landed files and external systems: audits, schema drift, bronze loads and record parsing."""
