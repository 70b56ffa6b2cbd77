"""Fact and dimension tables for reporting."""
