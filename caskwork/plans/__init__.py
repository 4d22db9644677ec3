"""Jobs and reports, with one package per domain.

In each package, ``queries`` runs the jobs against the tables in a data directory, and ``sql`` provides
independent DuckDB reference queries that the tests compare against.
"""
