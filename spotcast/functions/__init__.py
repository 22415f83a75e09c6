"""Column expressions for timestamps, numbers and JSON strings."""
