"""Column expressions: time, distance, number parsing and class scores."""
