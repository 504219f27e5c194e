"""Column expressions: parsing, date arithmetic, similarity measures and set signatures."""
