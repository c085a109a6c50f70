"""Column expressions for order timestamps, amounts, JSON messages and CSV fields."""
