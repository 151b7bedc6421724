"""Column expressions: null-safe arithmetic, classification metrics and business labels."""
