"""Synthetic test data and pure-Python reference implementations used to verify the jobs."""
