"""Column expressions: text parsing and statistics."""
