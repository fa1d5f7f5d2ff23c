"""Column expressions for tokenization, UTC time, geohashes and map geometry."""
