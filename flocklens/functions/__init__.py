"""Column expressions for ids, timestamps and JSON bodies."""
