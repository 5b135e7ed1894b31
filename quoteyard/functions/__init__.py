"""Column expressions for strict JSON parsing, type conversion, timestamps, encodings and HTML."""
