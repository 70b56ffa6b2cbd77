"""Skew-resistant DataFrame operators that stay distributed when a hot key has a large share of the rows."""
