"""Spark jobs that ingest and analyze liquor sales, city crime statistics and stock quotes."""
