"""Column expressions used across the plans."""
