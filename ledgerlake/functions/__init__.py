"""Column expressions for amounts, text, object keys and delimited records."""
