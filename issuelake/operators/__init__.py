"""Reusable DataFrame steps: versions per key, shaping, checks and statistics."""
