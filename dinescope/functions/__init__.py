"""Column expressions: text handling, lenient parsing and exact rounding."""
