"""Column expressions using built-in Spark functions for parsing, name normalization and metrics."""
