"""Column expressions for string parsing, time arithmetic, exact ratios and CSV splitting."""
