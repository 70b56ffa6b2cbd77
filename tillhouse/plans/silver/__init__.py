"""Silver layer: validation, quarantine, deduplication and repair."""
