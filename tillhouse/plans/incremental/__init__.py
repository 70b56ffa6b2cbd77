"""Incremental table loads that are safe to interrupt and rerun."""
