"""Column expressions for months, municipality codes, monetary amounts and names."""
