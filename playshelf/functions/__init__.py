"""Column expressions: strict JSON, text, dates, vectors and HTML links."""
