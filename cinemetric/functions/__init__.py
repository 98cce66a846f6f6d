"""Column expressions: text cleaning, tokenising, value checks and metrics."""
