"""Column expressions: JSON values, text patterns and typed parsing."""
