"""Column expressions for parsing, date arithmetic, deterministic random values and SQL generation."""
