"""Column expressions: parsing, text, vectors and probability distributions."""
