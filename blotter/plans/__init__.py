"""Jobs and reports built from operators and sources.

In each subpackage, ``queries`` runs them against the tables in a data directory, and ``sql``
provides independently written DuckDB reference queries that the tests compare the results with.
"""
