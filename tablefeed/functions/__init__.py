"""Column expressions: exact time arithmetic, window membership and JSON."""
