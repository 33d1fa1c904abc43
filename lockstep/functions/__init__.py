"""Column expressions composed from Spark built-in functions, plus helpers for Arrow batches."""
