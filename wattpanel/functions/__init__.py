"""Column expressions: text cleaning, numeric coercion, hashing and classification rules."""
