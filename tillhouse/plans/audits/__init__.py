"""Data quality, timeliness and consistency reports for the source tables."""
