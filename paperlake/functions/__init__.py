"""Column expressions for text, timestamps and records."""
