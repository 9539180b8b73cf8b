"""Column expressions for cleaning bank data, using only built-in Spark functions."""
