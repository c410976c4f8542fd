"""Reusable, skew-resistant DataFrame operators. None processes a large group in a single task."""
