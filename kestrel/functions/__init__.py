"""Column expressions: dates, rating validity, vectors, feature cleaning, text."""
