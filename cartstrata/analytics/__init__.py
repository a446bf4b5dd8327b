"""Sales and basket analytics that extend the golden tables."""
