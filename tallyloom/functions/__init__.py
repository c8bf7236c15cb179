"""Column expressions over event text, property lines and stored bytes."""
