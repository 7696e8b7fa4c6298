"""Entry points of the form ``query(spark, data_dir)`` that run against a directory of input tables.

Queries that publish tables also accept a ``warehouse``, defaulting to a new one in the session's
shared directory. Queries expressible in plain SQL have a DuckDB reference implementation in
``sql/<query>.sql``, and the tests check that both return the same results.
"""
